"""Compact cleaned boxes into an archive of a few large files, partitioned by camera and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from boxsift.functions.numeric import utc_date
from boxsift.operators.catalogue import with_camera
from boxsift.operators.cleaners import Cleaner, kept_boxes
from boxsift.operators.joins import exclude_recordings
from boxsift.reports.removals import with_status
from boxsift.sources.store import (
    CleaningOutput,
    PartitionLayout,
    TablePart,
    RecordingStore,
)
from boxsift.workspace import materialize

ARCHIVE = "archive"
PARTITION_COLUMNS = ("camera_id", "day")


class Archive(RecordingStore):
    """A recording store partitioned by camera and UTC start date. Either value is null if unknown."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, PartitionLayout(PARTITION_COLUMNS))


def archive_boxes(
    cleaned_boxes: DataFrame, report: DataFrame, recordings: DataFrame, store: Archive
) -> None:
    """Archive the cleaned boxes of the recordings in a cleaning report, overwriting their existing rows."""
    report = materialize(report.select("source", "status", "total", "removed"))
    valid_boxes = exclude_recordings(
        cleaned_boxes, report.filter(col("status") == "error")
    )
    recordings_with_day = recordings.withColumn("day", utc_date("started_at"))
    rows, sources = (
        with_camera(df, recordings_with_day, "day")
        for df in (valid_boxes, report.filter("total > removed"))
    )
    store.publish([TablePart(ARCHIVE, rows, sources)], report)


def clean_into_archive(
    boxes: DataFrame, cleaner: Cleaner, recordings: DataFrame, store: Archive
) -> None:
    """Clean boxes and archive the result without writing intermediate per-recording files."""
    verdicts = cleaner.assess(boxes)
    archive_boxes(
        kept_boxes(verdicts.mark(boxes)),
        with_status(verdicts.counts),
        recordings,
        store,
    )


def archive_cleaning_output(
    output: CleaningOutput, recordings: DataFrame, store: Archive
) -> None:
    """Compact the per-recording files of a cleaning job into the archive."""
    runs = output.history().filter(col("status") != "error").groupBy("source")
    latest_runs = runs.agg(
        F.max(struct("run_no", "status", "total", "removed")).alias("latest")
    )
    archive_boxes(
        output.cleaned(), latest_runs.select("source", "latest.*"), recordings, store
    )


def summarize_archive(store: Archive) -> DataFrame:
    """Return the recording count, box count and latest `received_at` per camera and day."""
    return (
        store.read(ARCHIVE)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count_distinct("source").alias("n_sources"),
            count("*").alias("n_boxes"),
            F.max("received_at").alias("last_received"),
        )
    )
