"""Size-limited stratified sampling of labelled texts, for fitting small models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

MAX_LABELS = 1000
N_HASH_BUCKETS = 2**40


def sample_ids_per_label(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample about `n_rows` rows per `label` (all, if it has fewer) from a materialized table by hashing `doc_id`."""
    cutoffs = {
        label: int(N_HASH_BUCKETS * min(1, n_rows / total))
        for label, total in _totals(df, count("*"))
    }
    return (
        df.filter(_hash_bucket("doc_id") <= _lookup_by_label(cutoffs))
        if cutoffs
        else df
    )


def sample_per_label(
    df: DataFrame, max_rows: int, max_bytes: int
) -> dict[object, list[str]]:
    """Sample distinct, untruncated texts per `label`, with labels ascending and texts in deterministic hash order.

    Each label is capped at `max_rows` texts and about `max_bytes`, so common labels do not dominate. Texts are
    sampled by hash, so duplicates do not make a text more likely to be selected. The table is scanned twice.
    """
    hashed = df.select("label", "text", _hash_bucket("text").alias("lot"))
    distinct = hashed.select(
        "label", "lot", octet_length("text").alias("size")
    ).distinct()
    totals = _totals(distinct, count("*"), F.sum("size"), F.min("lot"))
    if not totals:
        return {}
    cutoffs = {
        label: max(
            min_bucket,
            int(
                N_HASH_BUCKETS * min(1, max_rows / n_texts, max_bytes / max(n_bytes, 1))
            ),
        )
        for label, n_texts, n_bytes, min_bucket in sorted(totals)
    }
    sampled_df = hashed.filter(col("lot") <= _lookup_by_label(cutoffs)).distinct()
    sample = {label: [] for label in cutoffs}
    for row in sorted(sampled_df.collect(), key=lambda row: (row.lot, row.text)):
        sample[row.label].append(row.text)
    return {label: texts[:max_rows] for label, texts in sample.items()}


def _hash_bucket(name: str) -> Column:
    return pmod(xxhash64(name), lit(N_HASH_BUCKETS))


def _totals(df: DataFrame, *aggregates: Column) -> list[Row]:
    totals = df.groupBy("label").agg(*aggregates).take(MAX_LABELS + 1)
    if len(totals) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels cannot be classes")
    return totals


def _lookup_by_label(mapping: Mapping[object, int]) -> Column:
    return create_map(*(lit(value) for entry in mapping.items() for value in entry))[
        col("label")
    ]
