"""Queries that run the text operators with production settings, given a Spark session and a data directory.

The directory contains ``documents.parquet`` and, for the quality model, ``labels.parquet``. Vocabularies are
loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)
from tokenizers import Tokenizer

from boxsift.llm import byte_bpe
from boxsift.llm.batches import whole_text
from boxsift.llm.boilerplate import remove_boilerplate
from boxsift.llm.exact_duplicates import exact_duplicates
from boxsift.llm.identifiers import BASE_RULES
from boxsift.llm.language import LanguageModel
from boxsift.llm.near_duplicates import NearDuplicates
from boxsift.llm.packing import pack
from boxsift.llm.personal_data import find_personal_data
from boxsift.llm.quality import QualityModel, grades_from_labels
from boxsift.llm.spot_signatures import SpotSignatures, fingerprint_classes
from boxsift.llm.token_counts import count_tokens
from boxsift.llm.vocabularies import tokenizer_file

END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
CONTEXT_LENGTH = 1024
CLEAN_PROSE = 3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens using the word-level vocabulary."""
    return pack(docs, _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_LENGTH)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, and return digests of both results for auditing a tokenized copy."""
    tokenizer = byte_bpe.tokenizer_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document chunk to its training sequence, with a checksum of its token ids."""
    return training_sequences(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "bucket",
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, meaning those that appear in ten or more sources."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's email, IP, card and phone spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed the 1024-token context length."""
    return count_tokens(
        read_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json")
    ).select(
        "doc_id",
        octet_length(whole_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return NearDuplicates().classes(read_documents(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, and flag those at least 50% likely to be clean prose."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = QualityModel.fit(docs, grades_from_labels(labels.filter(~is_held_out())))
    scored = model.score(docs, min_grade=CLEAN_PROSE)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and mark the one to keep in each group."""
    return exact_duplicates(read_documents(spark, data_dir))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share the same prose, using a fingerprint similarity threshold of 0.8."""
    return fingerprint_classes(read_documents(spark, data_dir), SpotSignatures())


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))
