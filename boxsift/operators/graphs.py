"""Connected components and hop counts for graphs with long chains.

Graphs over video have temporal locality: an edge joins nodes that are close in time. With time-ordered ids,
a task that gets a range of ids can resolve whole segments of a chain in memory, and Spark iterates
only over the few edges between ranges. Results are correct for any ids, but time-ordered ids converge faster.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, greatest, least, row_number

from boxsift.functions.numeric import floor_div
from boxsift.operators.joins import lookup, union_all
from boxsift.workspace import materialize

MIN_EDGES_PER_TASK = 20_000
MAX_EDGES_PER_TASK = 2_000_000
NODES_PER_RANGE = 131_072
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label every node of the distinct edges (`a`, `b`) with a representative node of its `component`.

    Each task labels a bounded range of edges. When a node gets different labels from different
    tasks, those labels are merged by recursing on the smaller graph of label conflicts.
    """
    edges = materialize(
        edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )
    n_edges = edges.count()
    parallelism = min(
        edges.sparkSession.sparkContext.defaultParallelism,
        n_edges // MIN_EDGES_PER_TASK,
    )
    n_tasks = max(1, parallelism, math.ceil(n_edges / MAX_EDGES_PER_TASK))

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if edge_arrays:
            yield pa.record_batch(
                list(_label_components(np.hstack(edge_arrays), depth)),
                names=["node", "component"],
            )

    partitioned_edges = (
        edges.coalesce(1)
        if n_tasks == 1
        else edges.repartitionByRange(n_tasks, "a", "b")
    )
    local_labels = partitioned_edges.mapInArrow(
        label_partition, "node bigint, component bigint"
    )
    if n_tasks == 1:
        return materialize(local_labels)

    by_node = Window.partitionBy("node").orderBy("component")
    labels = materialize(
        local_labels.withColumns(
            {
                "chosen": first("component").over(by_node),
                "is_first": row_number().over(by_node) == 1,
            }
        )
    )
    conflicts = (
        labels.select(col("chosen").alias("a"), col("component").alias("b"))
        .filter("a != b")
        .distinct()
    )
    merged = connected_components(conflicts, depth + 1).toDF("component", "merged")
    resolved = lookup(labels.filter("is_first"), merged, ["component"])
    return materialize(
        resolved.select("node", coalesce("merged", "component").alias("component"))
    )


def _label_components(edges: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x n edge array and their component labels, using hooking and pointer jumping.

    Nodes are ranked by a hash that changes with the recursion depth. In id order, a chain whose
    edges all go to different tasks would shrink by only one node per level.
    """
    hashes = edges.ravel().view(np.uint64) * np.uint64(
        pow(HASH_MULTIPLIER, depth + 1, 2**64)
    )
    _, first_seen, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = edges.ravel()[first_seen]
    parent = np.arange(len(nodes))
    pending_edges = ranks.reshape(2, -1)
    while pending_edges.size:
        np.minimum.at(parent, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = parent[pending_edges]
        pending_edges = roots[:, roots[0] != roots[1]]
    return nodes, nodes[parent]


def with_components(nodes: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add each node's component as `name`. A `node` without edges is a component of its own."""
    labelled = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    return labelled.withColumn(name, coalesce("component", "node")).drop("component")


def hop_counts(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` for every reachable `node`.

    `seeds` holds distinct nodes and their initial hop counts. Each edge leads from `via` to `node` and
    adds one hop. Each iteration relaxes only the id ranges that received a lower candidate count, and
    materializes only the counts that improved.
    """

    def range_of(column: str) -> Column:
        return floor_div(col(column), NODES_PER_RANGE)

    def relax_range(range_seeds: pa.Table, range_edges: pa.Table) -> pa.Table:
        columns = (
            range_seeds["node"],
            range_seeds["hops"],
            range_edges["via"],
            range_edges["node"],
        )
        return pa.table(
            list(_propagate_hops(*(column.to_numpy() for column in columns))),
            names=["node", "hops"],
        )

    edges = materialize(edges.select("via", "node", range_of("node").alias("range")))
    is_internal = range_of("via") == col("range")
    frontier = materialize(seeds.select("node", col("hops").cast("long")))
    updates = [frontier.limit(0)]
    while not frontier.isEmpty():
        frontier = frontier.withColumn("range", range_of("node"))
        internal_edges = lookup(
            edges.filter(is_internal),
            frontier.select("range").distinct(),
            ["range"],
            "left_semi",
        )
        cogrouped = frontier.groupBy("range").cogroup(internal_edges.groupBy("range"))
        updates.append(
            _filter_improved_hops(
                cogrouped.applyInArrow(relax_range, "node bigint, hops bigint"),
                union_all(updates),
            )
        )
        neighbors = lookup(
            edges.filter(~is_internal),
            updates[-1].withColumnRenamed("node", "via"),
            ["via"],
            "inner",
        )
        frontier = _filter_improved_hops(
            _min_hops(neighbors.select("node", (col("hops") + 1).alias("hops"))),
            union_all(updates),
        )
    return _min_hops(union_all(updates))


def _filter_improved_hops(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Materialize the candidate hop counts that are lower than every known count for their node."""
    is_dominated = (col("known_node") == col("node")) & (
        col("known_hops") <= col("hops")
    )
    return materialize(
        candidates.join(
            known.toDF("known_node", "known_hops").hint("merge"),
            is_dominated,
            "left_anti",
        )
    )


def _min_hops(counts: DataFrame) -> DataFrame:
    return counts.groupBy("node").agg(F.min("hops").alias("hops"))


def _propagate_hops(
    seeds: np.ndarray, seed_hops: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run breadth-first relaxation within one range and return the reachable nodes and their hop counts."""
    nodes = np.unique(np.concatenate([seeds, src, dst]))
    by_src = np.argsort(src)
    edge_offsets = np.append(np.searchsorted(src[by_src], nodes), len(src))
    dst = np.searchsorted(nodes, dst[by_src])
    unreached = np.iinfo(np.int64).max
    hops = np.full(len(nodes), unreached)
    frontier = np.searchsorted(nodes, seeds)
    hops[frontier] = seed_hops
    while len(frontier):
        degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
        out_edges = np.repeat(
            edge_offsets[frontier + 1] - degrees.cumsum(), degrees
        ) + np.arange(degrees.sum())
        neighbors = dst[out_edges]
        candidate_hops = np.repeat(hops[frontier] + 1, degrees)
        frontier = np.unique(neighbors[candidate_hops < hops[neighbors]])
        np.minimum.at(hops, neighbors, candidate_hops)
    return nodes[hops != unreached], hops[hops != unreached]
