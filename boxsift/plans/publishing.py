"""Shared steps that prepare a cleaning job's report and output tables for publishing."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from boxsift.operators.cleaners import kept_boxes, removed_boxes
from boxsift.operators.joins import broadcast_limit, exclude_recordings, size_in_bytes
from boxsift.operators.shards import SHARD
from boxsift.sources.store import TablePart
from boxsift.workspace import materialize

logger = logging.getLogger(__name__)


def materialize_report(report: DataFrame) -> DataFrame:
    """Materialize a report with one row per recording, and log the recording count for each status."""
    report = materialize(report)
    for status, n_recordings, example_source in (
        report.groupBy("status").agg(count("*"), F.min("source")).collect()
    ):
        level = logging.INFO if status == "ok" else logging.WARNING
        logger.log(
            level,
            "%d recordings have the status %s, among them %s",
            n_recordings,
            status,
            example_source,
        )
    return report


def materialize_boxes(flagged_boxes: DataFrame) -> DataFrame:
    """Materialize flagged boxes for reuse. Each shard is written to one file, keeping its recordings co-located."""
    boxes = flagged_boxes.drop(SHARD)
    # Use positional names, since user-supplied column names may collide in Parquet.
    renamed = boxes.toDF(*(f"column_{index}" for index in range(len(boxes.columns))))
    return materialize(renamed, compact=True).toDF(*boxes.columns)


def split_cleaned_and_removed(
    flagged_boxes: DataFrame,
    report: DataFrame,
    reason_columns: Sequence[str] = (),
    is_colocated: bool = False,
) -> list[TablePart]:
    """Split boxes on `is_removed` into "cleaned" and "removed" table parts, excluding failed recordings.

    `reason_columns` are kept only for removed boxes. Boxes are written without another shuffle if they are
    sharded, or already stored with each recording in a single file (`is_colocated`).
    """
    if SHARD in flagged_boxes.columns:
        flagged_boxes = materialize_boxes(flagged_boxes)
        is_colocated = True
    failed_sources = report.filter(col("status") == "error").select("source")
    valid_boxes = exclude_recordings(flagged_boxes, failed_sources)
    # If the failed sources exceed the broadcast limit, the join shuffles and row order becomes nondeterministic.
    write_options = {
        "is_gathered": is_colocated,
        "is_stored": is_colocated
        and size_in_bytes(failed_sources) <= broadcast_limit(failed_sources),
    }
    return [
        TablePart(
            "cleaned",
            kept_boxes(valid_boxes).drop(*reason_columns),
            report.filter("total > removed"),
            **write_options,
        ),
        TablePart(
            "removed",
            removed_boxes(valid_boxes),
            report.filter("removed > 0"),
            **write_options,
        ),
    ]
