"""Frame gaps between successive detections in a cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    when,
    xxhash64,
)

from boxsift.functions.geometry import Grid
from boxsift.functions.numeric import frames_between, null_as_false
from boxsift.operators.joins import lookup
from boxsift.operators.ordered import with_preceding_max
from boxsift.operators.shards import SHARD, frame_bucket
from boxsift.schema import CELL_KEY
from boxsift.workspace import materialize, numbered


def cell_hits(boxes: DataFrame, grid: Grid, *aggregates: Column) -> DataFrame:
    """Aggregate boxes to one row per cell and frame. `gap` is null for the cell's first frame."""
    gridded_boxes = boxes.filter(isnotnull("frame")).withColumns(grid.numbers())
    hits = materialize(
        gridded_boxes.groupBy(*CELL_KEY, "frame").agg(
            count("*").alias("n_boxes"), *aggregates
        )
    )
    with_previous = with_preceding_max(
        hits, CELL_KEY, col("frame"), {"previous_frame": col("frame")}
    )
    return with_previous.withColumn(
        "gap", frames_between("previous_frame", "frame")
    ).drop("previous_frame")


def with_frame_gaps(
    boxes: DataFrame, grid: Grid, max_gap: int, unsharded_boxes: DataFrame | None = None
) -> DataFrame:
    """Add `diff`, the number of frames since the cell's previous box, and `is_new_group`, 1 if it exceeds `max_gap`.

    When boxes share a cell and a frame, one gets the gap and the others get 0, as does the cell's first
    frame. `diff` is null for a null frame.

    Sharded boxes stay in their shards. In that case `unsharded_boxes`, the same boxes before the shuffle, are
    cheaper to aggregate; they may omit recordings that fit within one frame bucket.
    """
    if SHARD in boxes.columns:
        with_gaps = _gaps_in_shards(
            boxes, grid, boxes if unsharded_boxes is None else unsharded_boxes
        )
    else:
        with_gaps = _gaps_by_joins(boxes, grid)
    diff = when(isnotnull("frame"), coalesce("_gap", lit(0)))
    return with_gaps.withColumns(
        {"diff": diff, "is_new_group": null_as_false(diff > max_gap).cast("int")}
    ).drop("_gap")


def _gaps_in_shards(
    boxes: DataFrame, grid: Grid, unsharded_boxes: DataFrame
) -> DataFrame:
    """Compute gaps with a window per cell and frame bucket, carrying over the last frame of the cell's previous bucket."""
    frame = col("frame")
    keys = grid.cell() | {"stretch": frame_bucket(frame)}
    by_bucket = unsharded_boxes.filter(frame.isNotNull()).groupBy(
        *(value.alias(name) for name, value in keys.items())
    )
    previous_bucket_end = lag("_last").over(
        Window.partitionBy(*CELL_KEY).orderBy("stretch")
    )
    boundaries = (
        by_bucket.agg(F.max(frame).alias("_last"))
        .withColumn("_before", previous_bucket_end)
        .filter(isnotnull("_before"))
    )
    joined = lookup(
        boxes, materialize(boundaries), keys, frames=(col("_last"), col("_last"))
    )
    # Recording names often share a prefix, so sorting on a hash first avoids most string comparisons.
    cell_window = Window.partitionBy(
        xxhash64(*keys.values()), *keys.values(), SHARD
    ).orderBy(frame)
    previous_frame = coalesce(lag(frame).over(cell_window), "_before")
    with_gaps = joined.withColumn("_before", previous_frame).withColumn(
        "_gap", frames_between("_before", "frame")
    )
    return with_gaps.drop("_last", "_before")


def _gaps_by_joins(boxes: DataFrame, grid: Grid) -> DataFrame:
    """Compute gaps by aggregating and joining back, which avoids sorting a skewed cell's or frame's boxes together."""
    numbered_boxes = numbered(boxes, "_row")
    hits = cell_hits(numbered_boxes, grid, F.min("_row").alias("_row"))
    row_gaps = hits.filter(isnotnull("gap")).select("_row", col("gap").alias("_gap"))
    return numbered_boxes.join(row_gaps.hint("merge"), "_row", "left").drop("_row")
