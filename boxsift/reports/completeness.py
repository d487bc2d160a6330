"""Completeness checks that reconcile received detections with the recordings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_subtract, when

from boxsift.operators.joins import lookup
from boxsift.operators.streaks import StreakFinder
from boxsift.schema import FRAME_KEY


def reconcile_recordings(
    boxes: DataFrame, recordings: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Assign each recording in `boxes` or `recordings` a `status`: unlisted, empty, overrun or ok."""
    detection_stats = (
        boxes.groupBy(*FRAME_KEY)
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("n_boxes"),
            count("frame").alias("frames_seen"),
            F.min("frame").alias("first_frame"),
            F.max("frame").alias("last_frame"),
        )
    )
    known_cameras = cameras.select("camera_id", lit(True).alias("camera_known"))
    listed_recordings = lookup(recordings, known_cameras, ["camera_id"]).select(
        "source", "n_frames", "camera_known", lit(True).alias("listed")
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(col("n_boxes") == 0, "empty")
        .when(col("last_frame") >= col("n_frames"), "overrun")
        .otherwise("ok")
    )
    joined = detection_stats.join(listed_recordings, "source", "full").fillna(
        {"n_boxes": 0, "frames_seen": 0, "camera_known": False}
    )
    return joined.select(
        "source",
        status.alias("status"),
        "n_boxes",
        "frames_seen",
        "first_frame",
        "last_frame",
        "camera_known",
    )


def find_detection_gaps(
    boxes: DataFrame, recordings: DataFrame, min_gap_frames: int = 240
) -> DataFrame:
    """Find runs of at least `min_gap_frames` frames without detections, including at a video's start and end.

    These are the gaps between streaks computed per recording rather than per cell. A sentinel row
    at frame -1 lets a gap at the start of the video be handled like any other.
    """
    sources = boxes.select("source").distinct().union(recordings.select("source"))
    active_frames = (
        boxes.filter(col("frame") >= 0)
        .select(*FRAME_KEY)
        .union(sources.withColumn("frame", lit(-1)))
    )
    streaks = StreakFinder(min_gap_frames, keys=("source",)).find(active_frames)
    gap_end = try_subtract(coalesce("next_streak_start", "n_frames"), lit(1))
    return (
        lookup(streaks, recordings.select("source", "n_frames"), ["source"])
        .withColumn("n_dark", try_subtract(gap_end, "end_frame"))
        .filter(col("n_dark") >= min_gap_frames)
        .select(
            "source",
            (col("end_frame") + 1).alias("first_frame"),
            gap_end.alias("last_frame"),
            "n_dark",
        )
    )
