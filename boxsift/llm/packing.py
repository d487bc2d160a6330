"""Pack documents into training sequences that need no padding and never cross document boundaries.

Each document is split by the binary decomposition of its length: 2,600 tokens become 2048 + 512 + 32 + 8. Each
chunk is a sequence, and sequences of equal length form a bucket from which a trainer samples full batches.
See Pouransari et al., "Dataset Decomposition", 2024.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from tokenizers import Tokenizer

from boxsift.llm.batches import (
    release_memory,
    broadcast_model,
    use_small_batches,
    whole_text,
)
from boxsift.llm.ragged import Ragged, running_total
from boxsift.llm.vocabularies import TOKEN_TYPE, WordwiseEncoder
from boxsift.session import get_shuffle_partitions

PIECE_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "ids": "binary",
}
SEQUENCES_PER_SHARD = 2**32


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    max_length: int = 2048,
    n_shards: int | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the tokens into one row per sequence.

    Each row has the `doc_id`, the chunk's `start` and `length` within the document's `doc_tokens` tokens, and
    its `ids` as little-endian 32-bit integers. `bucket` is log2 of the length. Each bucket is hash-partitioned
    into `n_shards` shards (by default one per shuffle partition), in a pseudorandom order that depends only
    on the row contents. `sequence_id` is unique, and consecutive within each `bucket` and `shard`.

    A null or empty text yields the single token `eos_id`. Duplicate rows and rows with a null `doc_id` are
    packed like any other row, and other columns are ignored. The tokens go through a single shuffle.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    n_shards = n_shards or get_shuffle_partitions(docs.sparkSession)
    chunk_hash = xxhash64("doc_id", "start", "ids")
    chunks = _split_documents(docs, tokenizer, eos_id, max_length).withColumn(
        "lot", chunk_hash
    )
    bucketed = chunks.withColumns(
        {"bucket": bit_count(col("length") - 1), "shard": pmod("lot", lit(n_shards))}
    )
    rank = (
        row_number().over(
            Window.partitionBy("shard", "bucket").orderBy("lot", "doc_id", "start")
        )
        - 1
    )
    first_id = (
        col("bucket").cast("long") * n_shards + col("shard")
    ) * SEQUENCES_PER_SHARD
    return bucketed.withColumn("sequence_id", first_id + rank).drop("lot")


def with_batches(sequences: DataFrame, batch_tokens: int) -> DataFrame:
    """Add a `batch_id` that groups equal-length sequences into batches of `batch_tokens` tokens.

    `batch_tokens` must be a power of two no smaller than the longest sequence. Only the last batch in each
    bucket and shard can be incomplete.
    """
    batch_size = greatest(floor(batch_tokens / col("length")), lit(1))
    return sequences.withColumn(
        "batch_id", col("sequence_id") - col("sequence_id") % batch_size
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write the output of `pack` to a new Parquet directory, partitioned by sequence length."""
    sequences.write.partitionBy("length").parquet(output_dir)


def piece_lengths(doc_tokens: np.ndarray, max_length: int) -> Ragged:
    """Decompose each document length into powers of two up to `max_length`, in descending order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] %= 2
    return Ragged(
        np.repeat(np.tile(powers, len(counts)), counts.ravel()),
        running_total(counts.sum(axis=1)),
    )


def _split_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, max_length: int
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    encoder = broadcast_model(docs.sparkSession, WordwiseEncoder(tokenizer))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            eos_tokens = Ragged(
                np.full(len(batch), eos_id, TOKEN_TYPE), np.arange(len(batch) + 1)
            )
            tokens = encoder.value.encode(batch["text"]).followed_by(eos_tokens)
            lengths = piece_lengths(tokens.lengths, max_length)
            chunks = Ragged(tokens.values, running_total(lengths.values))
            doc_indices = lengths.row_numbers()
            starts = chunks.offsets[:-1] - tokens.offsets[doc_indices]
            ids = chunks.to_bytes().cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                chunks.lengths,
                tokens.lengths[doc_indices],
                ids,
            ]
            yield pa.record_batch(columns, names=list(PIECE_COLUMNS))

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        ", ".join(f"{name} {dtype}" for name, dtype in PIECE_COLUMNS.items()),
    )
