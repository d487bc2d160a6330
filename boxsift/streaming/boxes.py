"""Streaming tables of boxes and points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct, try_add

from boxsift.operators.tracks import (
    MAX_STEP,
    POINT,
    accompanied_points,
    distinct_points,
)
from boxsift.schema import FRAME_KEY, GEOMETRY_COLUMNS
from boxsift.streaming.live_tables import Batch, LiveTables, TableSpec
from boxsift.workspace import materialize

LATEST_BOXES = TableSpec("latest_boxes", key=(*FRAME_KEY, "box_index"), time="frame")
UNKEYED_BOXES = TableSpec("unkeyed_boxes")
POINTS = TableSpec("points", time="frame")
CONFIRMED_POINTS = TableSpec("confirmed_points", time="frame")


def ingest_boxes(batch: Batch) -> None:
    """Upsert the latest version of each box along with its version count.

    Ties on arrival time are broken by column values. Rows with a null frame or box index
    cannot be deduplicated and are appended as is to a separate table.
    """
    key = LATEST_BOXES.key
    df = batch.rows.withColumn("n_versions", lit(1).cast("long"))
    has_key = isnotnull("frame") & isnotnull("box_index")
    incoming_df = df.filter(has_key)
    stored_df = batch.stored(
        LATEST_BOXES, incoming_df, incoming_df.select(*key, col("frame").alias("since"))
    )
    version = struct("received_at", *GEOMETRY_COLUMNS, "confidence")
    merged_df = (
        incoming_df.union(stored_df)
        .groupBy(*key)
        .agg(F.max(version).alias("latest"), F.sum("n_versions").alias("n_versions"))
    )
    batch.upsert(
        LATEST_BOXES,
        merged_df.select(*key, "latest.*", "n_versions").select(*df.columns),
    )
    batch.upsert(UNKEYED_BOXES, df.filter(~has_key))


def read_ingested_boxes(tables: LiveTables) -> DataFrame:
    """Return the union of the keyed and unkeyed boxes written by `ingest_boxes`."""
    return tables.read(LATEST_BOXES).union(tables.read(UNKEYED_BOXES))


def confirm_points(batch: Batch, max_step: float = MAX_STEP) -> None:
    """Append each point exactly once, as soon as an adjacent frame contains a nearby point."""
    incoming_df = distinct_points(batch.rows)
    frame = try_add("frame", "offset")
    offsets_df = incoming_df.select(
        *FRAME_KEY, explode(lit([-1, 0, 1])).alias("offset")
    )
    affected_frames = offsets_df.select(
        "source", frame.alias("frame"), frame.alias("since")
    )
    stored_df = batch.stored(POINTS, incoming_df, affected_frames)
    new_df = materialize(
        incoming_df.join(stored_df.hint("merge"), list(POINT), "left_anti")
    )
    batch.upsert(POINTS, new_df)

    confirmed_df = accompanied_points(new_df.union(stored_df), max_step)
    emitted_df = batch.stored(CONFIRMED_POINTS, incoming_df, affected_frames)
    batch.upsert(
        CONFIRMED_POINTS,
        confirmed_df.join(emitted_df.hint("merge"), list(POINT), "left_anti"),
    )
