"""Cluster similar documents from candidate buckets, using exact similarity without enumerating all pairs.

Buckets with the same minimum document id are merged into a *candidate group*, keyed by `hood`. Each task takes
the element sets of one group and returns just enough verified edges to span its clusters, so 1,000 near
duplicates produce 999 edges. Groups that are too large for one task go through three extra steps:

1. Count the elements unique to each member. This alone prunes most members of a group that only shares a
   common passage, and identifies the group's most representative member.
2. Partition the remaining members into blocks and replicate the representative to each, which connects a
   large cluster of near duplicates.
3. Compare members still outside the group's largest cluster with all others, one pair of blocks at a time.

A candidate pair is skipped only if it is already connected or provably below the similarity threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from boxsift.llm.ragged import Ragged
from boxsift.llm.skew import skew_join
from boxsift.operators.graphs import connected_components
from boxsift.operators.joins import broadcast_if_small
from boxsift.workspace import materialize

DOCS_PER_BLOCK = 1024
ELEMENTS_PER_BLOCK = 1_000_000
# Allows a similarity exactly at the threshold to pass despite floating-point rounding.
FLOAT_TOLERANCE = 1e-6


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text").filter(
        isnotnull("doc_id")
    )


def split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into those with the smallest `doc_id` per `digest` and edges to their duplicates."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n_copies")
    )
    joined = skew_join(
        sketches,
        materialize(groups.filter("n_copies > 1")),
        ["digest"],
        "n_copies",
        "left",
    )
    is_duplicate = col("doc_id") != coalesce("original", "doc_id")
    edges = joined.filter(is_duplicate).select(
        col("original").alias("a"), col("doc_id").alias("b")
    )
    return joined.filter(~is_duplicate).drop("original", "n_copies"), edges


def find_candidate_groups(members: DataFrame) -> DataFrame:
    """From `bucket` and `doc_id` rows, materialize the documents that share a bucket, with group ids in `hoods`."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hood"), count("*").alias("n_members")
    )
    candidates = skew_join(
        members, materialize(buckets.filter("n_members > 1")), ["bucket"], "n_members"
    )
    return materialize(
        candidates.groupBy("doc_id").agg(collect_set("hood").alias("hoods"))
    )


def find_verified_edges(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return edges (`a`, `b`) connecting all members of a group whose `elements` have Jaccard similarity >= `threshold`.

    `candidates` must have the columns from `find_candidate_groups` plus each document's distinct `elements`.
    """
    materialized = materialize(
        candidates.select("doc_id", "hoods", "elements", size("elements").alias("size"))
    )
    members = materialized.withColumn("hood", explode("hoods")).drop("hoods")
    sizes = members.groupBy("hood").agg(
        count("*").alias("n_members"), _n_blocks(lit(True)).alias("n_blocks")
    )
    large_groups = materialize(sizes.filter("n_blocks > 1").drop("n_blocks"))
    if large_groups.isEmpty():
        return _link_groups(members, ["hood"], threshold)
    joined = skew_join(members, large_groups, ["hood"], "n_members", "left")
    large_group_edges = _link_large_groups(
        joined.filter(isnotnull("n_members")).drop("n_members"), threshold
    )
    return _link_groups(joined.filter(isnull("n_members")), ["hood"], threshold).union(
        large_group_edges
    )


def classes(doc_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with its `class_id` (the smallest connected id), `class_size` and `kept` flag."""
    components = connected_components(edges.distinct())
    clusters = components.groupBy("component").agg(
        F.min("node").alias("class_id"), count("*").alias("class_size")
    )
    assignments = skew_join(
        components, materialize(clusters), ["component"], "class_size"
    )
    distinct_ids = doc_ids.select("doc_id").distinct()
    class_id = coalesce("class_id", "doc_id")
    return distinct_ids.join(
        assignments.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (class_id == col("doc_id")).alias("kept"),
    )


def find_spanning_edges(
    sets: Ragged, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Return row index pairs that span the similarity graph, treating rows with equal labels as already connected.

    The overlap of two sets is bounded by the number of elements each shares with any other set. Pairs whose
    bound is too low, such as sets of very different sizes, are pruned without computing their intersection.
    """

    def meets_threshold(
        overlap: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return overlap + FLOAT_TOLERANCE >= threshold * (
            sets.lengths[row] + sets.lengths[others] - overlap
        )

    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = sets.with_values(element_ids).filter(counts[element_ids] > 1)
    candidates = np.flatnonzero(
        shared.lengths + FLOAT_TOLERANCE >= threshold * sets.lengths
    )
    labels = labels.copy()
    in_row = np.zeros(len(counts), bool)
    edges = []
    for next_index, row in enumerate(candidates[:-1], 1):
        others = candidates[next_index:][labels[candidates[next_index:]] != labels[row]]
        others = others[
            meets_threshold(
                np.minimum(shared.lengths[row], shared.lengths[others]), row, others
            )
        ]
        if not len(others):
            continue
        other_sets = shared.take(others)
        in_row[shared[row]] = True
        similar = others[
            meets_threshold(
                other_sets.with_values(in_row[other_sets.values]).sums(np.int64),
                row,
                others,
            )
        ]
        in_row[shared[row]] = False
        merged_labels, first_indices = np.unique(labels[similar], return_index=True)
        edges += [(row, other) for other in similar[first_indices]]
        labels[np.isin(labels, merged_labels)] = labels[row]
    return np.array(edges, np.int64).reshape(-1, 2)


def _link_groups(
    df: DataFrame, keys: list[str], threshold: float, label_col: str = "doc_id"
) -> DataFrame:
    def link_group(group: pa.Table) -> pa.Table:
        sets = Ragged.from_lists(group["elements"].combine_chunks())
        edges = group["doc_id"].to_numpy()[
            find_spanning_edges(sets, group["label"].to_numpy(), threshold)
        ]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    projected = df.select(*keys, "doc_id", col(label_col).alias("label"), "elements")
    return projected.groupBy(*keys).applyInArrow(link_group, "a bigint, b bigint")


def _n_blocks(condition: Column) -> Column:
    by_elements = F.sum(when(condition, col("size"))) / ELEMENTS_PER_BLOCK
    return ceil(greatest(count_if(condition) / DOCS_PER_BLOCK, by_elements))


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _link_large_groups(members: DataFrame, threshold: float) -> DataFrame:
    candidates = _prune_candidates(members, threshold)
    counts = candidates.groupBy("hood").agg(_n_blocks(lit(True)).alias("n_blocks"))
    n_blocks = col("n_blocks")
    blocks = when(col("is_typical"), sequence(lit(0), n_blocks - 1)).otherwise(
        array(_block_id(n_blocks))
    )
    blocked = skew_join(
        candidates, materialize(counts), ["hood"], "n_blocks"
    ).withColumn("block", explode(blocks))
    labels = connected_components(
        _link_groups(blocked, ["hood", "block"], threshold).distinct()
    ).toDF("doc_id", "label")
    labelled = candidates.join(broadcast_if_small(labels), "doc_id", "left")
    block_pairs = _assign_block_pairs(
        labelled.withColumn("label", coalesce("label", "doc_id"))
    )
    return _link_groups(block_pairs, ["hood", "low", "high"], threshold, "label").union(
        labels
    )


def _prune_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Drop members that share too few elements with their group to match; flag its representative as `is_typical`.

    Elements unique to a member cannot be in an intersection but still count toward the union, which gives an
    upper bound on Jaccard similarity.
    """
    by_element = members.select(
        "hood", "doc_id", explode("elements").alias("element")
    ).groupBy("hood", "element")
    unique_elements = by_element.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).filter("n = 1")
    combined = members.select("hood", "doc_id", lit(0).alias("n")).unionByName(
        unique_elements.drop("element")
    )
    # Elements cannot be attributed to a single row when a doc_id is duplicated, so count none of them as unique.
    n_unique = when(count_if(col("n") == 0) == 1, F.sum("n")).otherwise(0)
    counts = materialize(
        combined.groupBy("hood", "doc_id").agg(n_unique.alias("n_own"))
    )
    group_stats = counts.groupBy("hood").agg(
        F.min(struct("n_own", "doc_id")).alias("typical"), count("*").alias("n")
    )
    with_counts = members.join(broadcast_if_small(counts), ["hood", "doc_id"])
    with_stats = skew_join(with_counts, materialize(group_stats), ["hood"], "n")
    can_match = col("size") - col("n_own") + FLOAT_TOLERANCE >= threshold * (
        col("size") + col("typical.n_own")
    )
    is_representative = col("doc_id") == col("typical.doc_id")
    return materialize(
        with_stats.filter(can_match).select(
            *members.columns, is_representative.alias("is_typical")
        )
    )


def _assign_block_pairs(labelled: DataFrame) -> DataFrame:
    """Assign each group's members to block pairs (`low`, `high`), skipping pairs within its largest cluster."""
    sizes = labelled.groupBy("hood", "label").count()
    largest = sizes.groupBy("hood").agg(
        F.max(struct("count", "label")).alias("main"), F.sum("count").alias("n")
    )
    pending = skew_join(
        labelled, materialize(largest.filter("main.count < n")), ["hood"], "n"
    )
    is_outlier = col("label") != col("main.label")
    counts = pending.groupBy("hood").agg(
        _n_blocks(is_outlier).alias("n_stray"), _n_blocks(~is_outlier).alias("n_main")
    )
    n_outlier = col("n_stray")
    n_main = col("n_main")
    block_id = when(is_outlier, _block_id(n_outlier)).otherwise(
        n_outlier + _block_id(n_main)
    )
    partners = sequence(
        lit(0), when(is_outlier, n_outlier + n_main).otherwise(n_outlier) - 1
    )
    paired = skew_join(pending, materialize(counts), ["hood"], "n_main").withColumn(
        "partner", explode(partners)
    )
    return paired.withColumns(
        {"low": least(block_id, "partner"), "high": greatest(block_id, "partner")}
    )
