"""Bee activity reports computed from cleaned detections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from boxsift.functions.numeric import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div
from boxsift.operators.catalogue import camera_region, with_camera, with_camera_settings
from boxsift.operators.ordered import BLOCK_WIDTH
from boxsift.schema import FRAME_KEY


def hourly_activity(boxes: DataFrame, recordings: DataFrame) -> DataFrame:
    """Count boxes and active frames per camera and UTC capture hour, for recordings with a valid start time and fps."""
    frame = col("frame")
    fps = when(col("fps") > 0, col("fps").cast("long"))
    whole_second_micros = try_multiply(floor_div(frame, fps), lit(MICROS_PER_SECOND))
    start_plus_subsecond_micros = unix_micros("started_at") + floor_div(
        pmod(frame, fps) * MICROS_PER_SECOND, fps
    )
    hour_start = timestamp_micros(
        floor_div(col("instant"), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
    return (
        with_camera(_count_boxes_per_frame(boxes), recordings, "started_at", "fps")
        .withColumn(
            "instant", try_add(start_plus_subsecond_micros, whole_second_micros)
        )
        .filter(isnotnull("instant"))
        .groupBy("camera_id", hour_start.alias("hour_start"))
        .agg(
            F.sum("count").alias("n_boxes"),
            count("*").alias("active_frames"),
            count_distinct("source").alias("n_sources"),
            F.max("count").alias("max_per_frame"),
        )
    )


def peak_activity(boxes: DataFrame, n_frames: int = 240) -> DataFrame:
    """Find the sliding window of `n_frames` frames with the most boxes per recording; ties go to the earliest.

    Each recording is partitioned into blocks of frames that overlap the start of the next block,
    so no single task has to process a whole recording.
    """
    block_width = max(BLOCK_WIDTH, n_frames)
    offset = pmod("frame", lit(block_width))
    block_shift = col("lent")
    block_window = Window.partitionBy("source", "block").orderBy("offset")

    def sliding_sum(value: Column) -> Column:
        sum_through_end = F.sum(value).over(
            block_window.rangeBetween(Window.unboundedPreceding, n_frames - 1)
        )
        return sum_through_end - F.sum(value).over(block_window) + value

    candidate = struct(
        (-col("n_boxes")).alias("rank"),
        col("frame").alias("start_frame"),
        "n_boxes",
        "active_frames",
    )
    share = col("best.n_boxes") / col("total")
    return (
        _count_boxes_per_frame(boxes)
        .withColumn(
            "lent",
            explode(when(offset < n_frames - 1, lit([0, 1])).otherwise(lit([0]))),
        )
        .withColumns(
            {
                "block": floor_div(col("frame"), block_width) - block_shift,
                "offset": offset + block_shift * block_width,
            }
        )
        .withColumns(
            {"n_boxes": sliding_sum(col("count")), "active_frames": sliding_sum(lit(1))}
        )
        .filter(block_shift == 0)
        .groupBy("source")
        .agg(F.min(candidate).alias("best"), F.sum("count").alias("total"))
        .select(
            "source",
            "best.start_frame",
            "best.n_boxes",
            "best.active_frames",
            share.alias("share"),
        )
    )


def entrance_traffic(
    tracks: DataFrame, recordings: DataFrame, cameras: DataFrame, min_duration: int = 3
) -> DataFrame:
    """Count each recording's tracks by whether they start and end inside the camera's region of interest."""
    eligible_tracks = tracks.filter(
        col("end_frame") - col("start_frame") >= min_duration
    )
    starts_in_roi, ends_in_roi = (
        ~camera_region().excludes(col(f"{endpoint}_x"), col(f"{endpoint}_y"))
        for endpoint in ("start", "end")
    )
    return (
        with_camera_settings(eligible_tracks, recordings, cameras)
        .groupBy("source")
        .agg(
            count_if(~starts_in_roi & ends_in_roi).alias("n_arrivals"),
            count_if(starts_in_roi & ~ends_in_roi).alias("n_departures"),
            count_if(starts_in_roi & ends_in_roi).alias("n_inside"),
            count_if(~starts_in_roi & ~ends_in_roi).alias("n_outside"),
        )
    )


def _count_boxes_per_frame(boxes: DataFrame) -> DataFrame:
    return boxes.filter(isnotnull("frame")).groupBy(*FRAME_KEY).count()
