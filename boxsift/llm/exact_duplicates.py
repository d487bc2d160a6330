"""Communication-efficient exact deduplication (Sanders, Schlag and Müller, 2013).

1. Each partition (`sender`) sorts short fingerprints of its texts, Golomb-codes them and sends them to the
   `owner` of each fingerprint range. This takes about three bytes per document.
2. The owner replies to each message with a bitmap of the fingerprints it also received from other senders.
3. Flagged documents are duplicate candidates. Only these are shuffled and grouped by their full text.

Documents are materialized in a table bucketed by sender, so joining the bitmaps does not shuffle them.
Materializing also keeps the row numbers referenced by the bitmaps stable if an executor is lost.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    getbit,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from boxsift.llm import golomb
from boxsift.llm.batches import whole_text
from boxsift.llm.ragged import Ragged, running_total
from boxsift.llm.skew import skew_join
from boxsift.session import get_shuffle_partitions
from boxsift.workspace import materialize, materialize_bucketed

ROW_BITS = 20
FINGERPRINTS_PER_PARTITION = 2_000_000


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the common case."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, false_alarm_bits: int = 10) -> DataFrame:
    """Group exact duplicates and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Rows are grouped by their text after `normalize_whitespace`; `text_sha256` is the digest of that text. Null
    text is treated as empty. Each group keeps the row with the smallest `doc_id`, reported as `keep_id`. If
    several rows share that id, only one is kept. Null ids sort last. Other columns are ignored.

    About one in 2 ** `false_alarm_bits` unique documents is a false-positive candidate, which only adds shuffle cost.
    """
    texts = docs.select(
        "doc_id",
        normalize_whitespace(whole_text()).alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    key_columns = {
        "sender": shiftright("row", ROW_BITS),
        "hash": xxhash64("text"),
        "digest": _digest(),
    }
    bucketed = materialize_bucketed(texts.withColumns(key_columns), "sender")
    with_bitmaps = bucketed.join(
        build_candidate_bitmaps(bucketed, false_alarm_bits).hint("shuffle_hash"),
        "sender",
    )
    bit_index = col("row").bitwiseAND(2**ROW_BITS - 1).cast("int")
    is_candidate = (
        getbit(get("suspects", shiftright(bit_index, 6)), bit_index % 64) == 1
    )

    candidates = with_bitmaps.filter(is_candidate)
    first_row = F.min(
        struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "row")
    ).alias("first")
    groups = candidates.groupBy("text").agg(first_row, count("*").alias("group_size"))
    verified_groups = materialize(
        groups.select(_digest().alias("digest"), "first", "group_size")
    )
    grouped_docs = skew_join(
        candidates, verified_groups, ["digest"], "group_size"
    ).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        "digest",
    )
    unique_docs = with_bitmaps.filter(~is_candidate).select(
        "doc_id", "doc_id", lit(1), lit(True), "digest"
    )
    return (
        grouped_docs.union(unique_docs)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def build_candidate_bitmaps(docs: DataFrame, false_alarm_bits: int) -> DataFrame:
    """Materialize a candidate bitmap for each `sender`, with one bit per row in the 64-bit words of `suspects`."""
    n_rows = max(docs.count(), 1)
    n_owners = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_rows / FINGERPRINTS_PER_PARTITION),
    )
    range_size = math.ceil((n_rows << false_alarm_bits) / n_owners)

    def encode(group: pa.Table) -> pa.Table:
        owners, remainders = np.divmod(
            np.unique(group["fingerprint"].to_numpy()), range_size
        )
        recipients, starts = np.unique(owners, return_index=True)
        payloads = [
            golomb.encode(values) for values in np.split(remainders, starts[1:])
        ]
        return pa.table(
            {
                "sender": pa.repeat(group["sender"][0], len(payloads)),
                "owner": recipients,
                "code": payloads,
            }
        )

    def reply(requests: pa.Table) -> pa.Table:
        messages = [golomb.decode(payload) for payload in requests["code"].to_pylist()]
        _, inverse, counts = np.unique(
            np.concatenate(messages), return_inverse=True, return_counts=True
        )
        is_dup = Ragged(
            counts[inverse] > 1,
            running_total(np.array([len(message) for message in messages])),
        )
        bitmaps = [np.packbits(is_dup[i]).tobytes() for i in range(len(requests))]
        return (
            requests.drop_columns("code")
            .append_column("count", [is_dup.lengths])
            .append_column("bitmap", [bitmaps])
        )

    def merge_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
        _, inverse, counts = np.unique(
            group["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
        )
        sorted_replies = replies.sort_by("owner").to_pylist()
        bits = [
            np.unpackbits(np.frombuffer(row["bitmap"], np.uint8), count=row["count"])
            for row in sorted_replies
        ]
        bit_indices = group["row"].to_numpy() % 2**ROW_BITS
        is_candidate = np.zeros((bit_indices.max() // 64 + 1) * 64, bool)
        is_candidate[bit_indices] = (np.concatenate(bits) | (counts > 1))[inverse]
        words = np.packbits(is_candidate, bitorder="little").view("<i8")
        return pa.table({"sender": group["sender"][:1], "suspects": [words]})

    fingerprints = docs.select(
        "sender", "row", pmod("hash", lit(range_size * n_owners)).alias("fingerprint")
    )
    encoded = (
        fingerprints.drop("row")
        .groupBy("sender")
        .applyInArrow(encode, "sender bigint, owner bigint, code binary")
    )
    reply_df = encoded.groupBy("owner").applyInArrow(
        reply, "sender bigint, owner bigint, count bigint, bitmap binary"
    )
    cogrouped = fingerprints.groupBy("sender").cogroup(
        materialize(reply_df).groupBy("sender")
    )
    return materialize(
        cogrouped.applyInArrow(merge_replies, "sender bigint, suspects array<bigint>")
    )


def _digest() -> Column:
    return unhex(sha2("text", 256))
