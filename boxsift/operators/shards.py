"""Partition boxes into shards with a single shuffle that all downstream joins, windows and writes reuse.

A shard contains whole frame buckets, so a clip stays in one shard and a long recording is distributed across all
of them. Streak, cell and review data is then replicated to the shards covering its frames, so the boxes are not
shuffled again.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from boxsift.workspace import materialize

SHARD = "boxsift_shard"
STRETCH_BITS = 15
MIN_BOXES_PER_SHARD = 20_000
BOXES_PER_SHARD = 512_000
MAX_BOXES_PER_CLIP = 50_000
MAX_BOXES_PER_STRETCH = 250_000


@dataclass(frozen=True)
class RecordingStats:
    """Materialized `n_boxes` counts for all `recordings`, and the partitioning settings derived from them.

    A clip is a recording small enough to process in one task. `is_even` means every frame bucket fits in a shard.
    """

    recordings: DataFrame
    n_shards: int
    has_clips: bool
    has_large: bool
    is_even: bool

    def large(self) -> DataFrame:
        """Return the recordings that are too large to be clips."""
        return self.recordings.filter(col("n_boxes") > MAX_BOXES_PER_CLIP)

    def label(self, boxes: DataFrame) -> DataFrame:
        """Add the shard column. Skewed data is left unsharded, so it falls back to joins that can split any key."""
        return with_shard(boxes, self.n_shards, col("frame")) if self.is_even else boxes

    def gather(self, boxes: DataFrame) -> DataFrame:
        """Assign shards with `label` and repartition the boxes by shard."""
        return gather(self.label(boxes))


def compute_recording_stats(
    boxes: DataFrame, extra_counts: Mapping[str, Column] | None = None
) -> RecordingStats:
    """Count boxes per recording. `extra_counts` maps additional column names to the conditions to count."""
    conditions = {"n_boxes": lit(True), **(extra_counts or {})}
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    bucket_counts = boxes.groupBy("source", frame_bucket(col("frame"))).agg(*counts)
    sums = (F.sum(name).alias(name) for name in conditions)
    recordings = materialize(
        bucket_counts.groupBy("source").agg(*sums, F.max("n_boxes").alias("fullest"))
    )
    summary = recordings.agg(
        F.sum("n_boxes"), F.min("n_boxes"), F.max("n_boxes"), F.max("fullest")
    ).first()
    total_boxes, min_boxes, max_boxes, max_bucket_boxes = (
        value or 0 for value in summary
    )
    parallelism = min(
        boxes.sparkSession.sparkContext.defaultParallelism,
        total_boxes // MIN_BOXES_PER_SHARD,
    )
    return RecordingStats(
        recordings,
        # A power of two minimizes the number of pooled-table buckets that a shard's clips map to.
        n_shards=2
        ** math.ceil(math.log2(max(2, parallelism, total_boxes / BOXES_PER_SHARD))),
        has_clips=min_boxes <= MAX_BOXES_PER_CLIP,
        has_large=max_boxes > MAX_BOXES_PER_CLIP,
        is_even=max_bucket_boxes <= MAX_BOXES_PER_STRETCH,
    )


def frame_bucket(frame: Column) -> Column:
    """Return the bucket number of a frame. Null frames are treated as frame 0."""
    return shiftright(coalesce(frame.cast("long"), lit(0)), STRETCH_BITS)


def shard_count(rows: DataFrame) -> int:
    """Return the number of shards, or 0 if `rows` has no shard column."""
    return rows.schema[SHARD].metadata["n_shards"] if SHARD in rows.columns else 0


def with_shard(rows: DataFrame, n_shards: int, frame: Column) -> DataFrame:
    """Add the shard column, derived from each row's recording and `frame`."""
    return _with_bucket_shard(rows, n_shards, frame_bucket(frame))


def gather(rows: DataFrame) -> DataFrame:
    """Repartition by shard, or return `rows` unchanged if it has no shard column."""
    return (
        rows.repartitionById(n_shards, SHARD)
        if (n_shards := shard_count(rows))
        else rows
    )


def replicate_to_shards(
    rows: DataFrame, n_shards: int, first: Column, last: Column
) -> DataFrame:
    """Replicate each row once to every shard that covers any of its recording's frames from `first` to `last`."""
    buckets = sequence(
        frame_bucket(first),
        least(frame_bucket(last), frame_bucket(first) + n_shards - 1),
    )
    return gather(
        _with_bucket_shard(
            rows.withColumn(SHARD, explode(buckets)), n_shards, col(SHARD)
        )
    )


def _with_bucket_shard(rows: DataFrame, n_shards: int, stretch: Column) -> DataFrame:
    shard = pmod(xxhash64("source") % n_shards + stretch, lit(n_shards)).cast("int")
    return rows.withColumn(SHARD, shard).withMetadata(SHARD, {"n_shards": n_shards})
