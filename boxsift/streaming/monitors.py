"""Streaming metrics for monitoring uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from boxsift.functions.numeric import (
    MAX_BIGINT,
    MICROS_PER_SECOND,
    finite_or_null,
    frames_between,
)
from boxsift.operators.catalogue import camera_region, with_camera_settings
from boxsift.operators.joins import lookup
from boxsift.operators.ordered import with_preceding_max
from boxsift.sources.tables import Tables
from boxsift.streaming.live_tables import Batch, LiveTables, TableSpec
from boxsift.workspace import materialize

ROI_WINDOWS = TableSpec("roi_windows", key=("camera_id", "window_start"))
ARRIVALS = TableSpec("arrivals", time="instant")
UPLOAD_LATENESS = TableSpec(
    "upload_lateness", key=("source", "instant"), time="instant"
)
MAX_FRAME_BY_SOURCE = TableSpec("top_frames", key=("source",))


def count_roi_activity(
    batch: Batch,
    catalogue: Tables,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> None:
    """Update the box count and the fraction outside the ROI, per camera and sliding arrival-time window.

    A sudden jump in the fraction suggests the camera was bumped. The catalogue is reloaded for every
    batch because recordings are added while the stream runs.
    """
    key = ROI_WINDOWS.key
    is_outside = camera_region().excludes(finite_or_null("x"), finite_or_null("y"))
    incoming_df = (
        with_camera_settings(batch.rows, catalogue.recordings, catalogue.cameras)
        .groupBy(
            "camera_id",
            window("received_at", length, slide)["start"].alias("window_start"),
        )
        .agg(count("*").alias("n_boxes"), count_if(is_outside).alias("n_outside"))
    )
    stored_df = batch.stored(ROI_WINDOWS, incoming_df, incoming_df.select(*key))
    totals = (
        incoming_df.union(stored_df)
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in ("n_boxes", "n_outside")))
    )
    batch.upsert(
        ROI_WINDOWS,
        totals.withColumn("outside_share", col("n_outside") / col("n_boxes")),
    )


def measure_lateness(batch: Batch, max_gap: int = 30) -> None:
    """Track how far each upload's boxes lag behind the recording's high-water mark (highest frame received earlier).

    An upload is the set of a recording's rows with the same arrival timestamp. If one is read out of order,
    later uploads are recomputed, so the result does not depend on micro-batch boundaries.
    """
    upload_key = UPLOAD_LATENESS.key
    valid_df = batch.rows.filter(isnotnull("frame")).withColumn(
        "instant", unix_micros("received_at")
    )
    incoming_df = materialize(valid_df.groupBy(*upload_key, "frame").count())
    batch.upsert(ARRIVALS, incoming_df)
    recompute_bounds = incoming_df.select("source", col("instant").alias("since"))
    frame_counts = incoming_df.union(
        batch.stored(ARRIVALS, incoming_df, recompute_bounds)
    )

    received_frames = frame_counts.select(*upload_key, col("frame").alias("top_frame"))
    stored_max_frames = batch.stored(
        MAX_FRAME_BY_SOURCE,
        received_frames.drop("instant"),
        incoming_df.select("source"),
    )
    max_frame = F.max("top_frame").alias("top_frame")
    batch.upsert(
        MAX_FRAME_BY_SOURCE,
        received_frames.drop("instant")
        .union(stored_max_frames)
        .groupBy("source")
        .agg(max_frame),
    )
    # Seed the running max with the earliest recomputed upload's stored high-water mark, or else the stored max frame.
    stored_high_water_marks = batch.stored(
        UPLOAD_LATENESS,
        received_frames.withColumnRenamed("top_frame", "front"),
        recompute_bounds,
    )
    seed_candidates = stored_high_water_marks.union(
        stored_max_frames.select("source", lit(MAX_BIGINT), "top_frame")
    )
    seed_df = seed_candidates.groupBy("source").agg(
        lit(-MAX_BIGINT), F.min(struct("instant", "front"))["front"]
    )
    max_frames = received_frames.union(seed_df).groupBy(*upload_key).agg(max_frame)
    high_water_marks = with_preceding_max(
        max_frames,
        ["source"],
        col("instant"),
        {"front": col("top_frame")},
        60 * MICROS_PER_SECOND,
    )

    lateness = when(
        col("front") > col("frame"), frames_between("frame", "front")
    ).otherwise(0)
    metrics_df = (
        lookup(
            frame_counts, materialize(high_water_marks.drop("top_frame")), upload_key
        )
        .groupBy(*upload_key)
        .agg(
            F.max("front").alias("front"),
            F.sum("count").alias("n_boxes"),
            F.sum(when(lateness > 0, col("count")).otherwise(0)).alias("n_late"),
            F.sum(when(lateness > max_gap, col("count")).otherwise(0)).alias(
                "n_beyond_gap"
            ),
            F.max(lateness).alias("max_lateness"),
        )
    )
    batch.upsert(UPLOAD_LATENESS, metrics_df)


def lateness_per_recording(tables: LiveTables) -> DataFrame:
    """Aggregate the metrics written by `measure_lateness` per recording."""
    counts = (F.sum(name).alias(name) for name in ("n_boxes", "n_late", "n_beyond_gap"))
    return (
        tables.read(UPLOAD_LATENESS)
        .groupBy("source")
        .agg(*counts, F.max("max_lateness").alias("max_lateness"))
    )
