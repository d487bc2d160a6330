"""Spatiotemporal joins to find witnesses: nearby boxes of other streaks that link a short streak to a flight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    sequence,
    struct,
)

from boxsift.functions.numeric import floor_div, shift_frame
from boxsift.operators.joins import join_in_shards, lookup
from boxsift.operators.shards import SHARD
from boxsift.schema import CELL_KEY

# Buckets span several times the search radius, since replicating a streak costs far more than a comparison.
TILE_SIZE_FACTOR = 5
PERIOD_LENGTH_FACTOR = 16

PROBE_COLUMNS = (*CELL_KEY, "start_frame", "end_frame", "avg_x", "avg_y")


def find_witness_pairs(
    streaks: DataFrame,
    boxes: DataFrame,
    max_distance: float,
    frame_tolerance: int,
    include_own_boxes: bool = False,
) -> DataFrame:
    """Return one row per streak and witness, with the streak's columns, `witness`, `distance` and `frame_offset`.

    A witness is a box from another streak in the same source, within `frame_tolerance` frames of the
    streak's start or end, whose center is less than `max_distance` from the streak's mean center on
    each axis. `streaks` holds short streaks with their mean center, `boxes` must have grid cells assigned,
    and `witness` is the box's row as a struct. Prune `streaks` to the required columns first.

    The range join is implemented as an equi-join on space and time buckets. A cell holds one streak
    at a time, so the number of candidate streaks per box is bounded by the surrounding cells,
    regardless of frame density. Sharded inputs are joined within their shards.
    """
    return _join_witnesses(
        streaks, boxes, max_distance, frame_tolerance, include_own_boxes, "inner"
    )


def with_witnessed(
    streaks: DataFrame, boxes: DataFrame, max_distance: float, frame_tolerance: int
) -> DataFrame:
    """Add a `witnessed` flag (see `find_witness_pairs`). Both inputs must be sharded, and sharding is preserved."""
    # The join keeps only the box's source column, which is null for unmatched streaks.
    probes = streaks.withColumn("_source", col("source"))
    group_keys = (col("_source").alias("source"), "gx", "gy", "start_frame", SHARD)
    passthrough_aggs = (
        any_value(name).alias(name)
        for name in streaks.drop(*CELL_KEY, "start_frame", SHARD).columns
    )
    pairs = _join_witnesses(
        probes, boxes, max_distance, frame_tolerance, False, "right"
    )
    return pairs.groupBy(*group_keys).agg(
        *passthrough_aggs, bool_or(isnotnull("witness.frame")).alias("witnessed")
    )


def _join_witnesses(
    streaks: DataFrame,
    boxes: DataFrame,
    max_distance: float,
    frame_tolerance: int,
    include_own_boxes: bool,
    how: str,
) -> DataFrame:
    tile_size = TILE_SIZE_FACTOR * max_distance
    period_length = PERIOD_LENGTH_FACTOR * max(frame_tolerance, 1)

    def get_tile_range(center_col: str) -> Column:
        return sequence(
            floor((col(center_col) - max_distance) / tile_size),
            floor((col(center_col) + max_distance) / tile_size),
        )

    periods = sequence(
        floor_div(shift_frame("start_frame", -frame_tolerance), period_length),
        floor_div(shift_frame("end_frame", frame_tolerance), period_length),
    )
    probes = (
        streaks.withColumn("period", explode(periods))
        .withColumn("tile_x", explode(get_tile_range("avg_x")))
        .withColumn("tile_y", explode(get_tile_range("avg_y")))
    )

    box = col("witness")
    join_keys = {
        "period": floor_div(box["frame"], period_length),
        "tile_x": floor(box["center_x"] / tile_size),
        "tile_y": floor(box["center_y"] / tile_size),
        "source": col("source"),
    }
    start = col("start_frame")
    end = col("end_frame")
    is_same_streak = (
        (box["gx"] == col("gx"))
        & (box["gy"] == col("gy"))
        & box["frame"].between(start, end)
    )
    distance = greatest(
        F.abs(box["center_x"] - col("avg_x")), F.abs(box["center_y"] - col("avg_y"))
    )
    frame_offset = least(F.abs(box["frame"] - start), F.abs(box["frame"] - end))
    join_condition = (
        (~is_same_streak | include_own_boxes)
        & (distance < max_distance)
        & (frame_offset <= frame_tolerance)
    )

    shared_columns, join_fn = (
        (["source", SHARD], join_in_shards)
        if SHARD in boxes.columns
        else (["source"], lookup)
    )
    box_struct = struct(*(name for name in boxes.columns if name not in shared_columns))
    candidates = boxes.filter(isnotnull("frame")).select(
        *shared_columns, box_struct.alias("witness")
    )
    pairs = join_fn(candidates, probes, join_keys, how, join_condition)
    return pairs.withColumns({"distance": distance, "frame_offset": frame_offset})
