"""Five-stage pipeline that turns raw documents into training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns, and update
`n_chars` if they change `text`. Each stage's output is materialized before the next stage starts,
so executor loss never recomputes an earlier stage. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from boxsift.llm.batches import transform_preserving_columns
from boxsift.llm.boilerplate import remove_boilerplate
from boxsift.llm.language import LanguageModel
from boxsift.llm.near_duplicates import NearDuplicates
from boxsift.llm.personal_data import redact
from boxsift.llm.queries import read_documents, training_sequences
from boxsift.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the `lang` labels, drop the documents it rejects, and fill null labels with its predictions.

    Null texts and texts without letters are dropped. If no document has a `lang`, all documents are dropped.
    """
    identify_language = LanguageModel.fit(docs).identify

    def filter_by_language(df: DataFrame) -> DataFrame:
        return (
            identify_language(df)
            .filter(~col("rejected"))
            .withColumn("lang", coalesce("lang", "lang_pred"))
        )

    return transform_preserving_columns(docs, ("text", "lang"), filter_by_language)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents left blank.

    Texts that were already null or blank are unchanged.
    """

    def strip_lines(df: DataFrame) -> DataFrame:
        cleaned = remove_boilerplate(df, keep_first=True)
        return _with_char_count(
            cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S"))
        )

    return transform_preserving_columns(
        docs, ("doc_id", "text", "source", "n_chars"), strip_lines
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest `doc_id`, per cluster of exact and near duplicates. Null text counts as empty."""
    return NearDuplicates().drop(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, account numbers and secrets with placeholders. All rows are kept, and null text stays null."""
    return transform_preserving_columns(
        docs, ("text", "n_chars"), lambda df: _with_char_count(redact(df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences with power-of-two lengths. Null text counts as empty."""
    return training_sequences(docs).withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("long")}
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training sequences."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
