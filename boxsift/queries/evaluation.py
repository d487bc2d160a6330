"""Evaluate the cleaners against each other, against manual reviews, and across cameras and days."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.reports import comparisons, removals
from boxsift.sources.tables import Tables


def removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many boxes each of the four cleaners would remove per recording."""
    tables = Tables(spark, data_dir)
    return comparisons.removal_report(tables.detections, tables.recordings)


def cleaner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize box-level agreement between the four cleaners."""
    return comparisons.cleaner_agreement(Tables(spark, data_dir).detections)


def literal_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare verdicts under the original (literal) and corrected rules to find recordings that need reprocessing."""
    return comparisons.literal_differences(Tables(spark, data_dir).detections)


def score_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaner per camera on false and real detections removed, using manual reviews as ground truth."""
    tables = Tables(spark, data_dir)
    return comparisons.score_cleaners(
        tables.detections, tables.box_reviews, tables.recordings
    )


def score_track_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `score_cleaners` metrics for track- and flight-based cleaning alongside the four grid cleaners."""
    tables = Tables(spark, data_dir)
    return comparisons.score_with_trackers(
        tables.detections, tables.box_reviews, tables.recordings
    )


def compare_detector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the boxes matched, lost and added by a second detector run, per recording."""
    tables = Tables(spark, data_dir)
    return comparisons.compare_runs(tables.detections, tables.redetections)


def density_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's spatial box density before and after the composite cleaner."""
    tables = Tables(spark, data_dir)
    return removals.density_before_after(tables.detections, tables.recordings)


def removal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the composite cleaner's removals by site, camera and day, with subtotals."""
    tables = Tables(spark, data_dir)
    return removals.removal_rollup(tables.detections, tables.recordings, tables.cameras)


def removal_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's removal rate and flag outliers within each camera."""
    tables = Tables(spark, data_dir)
    return removals.removal_rate_outliers(tables.detections, tables.recordings)
