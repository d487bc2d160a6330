"""Queries for background clutter and bee activity in each camera's scene."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.operators.cleaners import StationaryCleaner, kept_boxes
from boxsift.reports import activity, clutter
from boxsift.sources.tables import Tables


def persistent_clutter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells flagged as static in many of a camera's recordings, e.g. because of dirt on the lens."""
    tables = Tables(spark, data_dir)
    return clutter.persistent_clutter(tables.detections, tables.recordings)


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's ten longest streaks, the most likely background objects."""
    tables = Tables(spark, data_dir)
    return clutter.longest_streaks(tables.detections, tables.recordings)


def approx_heavy_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cells by box count across all cameras."""
    tables = Tables(spark, data_dir)
    return clutter.find_heavy_hitter_cells(tables.detections, tables.recordings)


def clutter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent static cells into one mask per clutter region."""
    return clutter.clutter_regions(Tables(spark, data_dir).detections)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the boxes kept by the stationary cleaner by camera and capture hour."""
    tables = Tables(spark, data_dir)
    return activity.hourly_activity(
        kept_boxes(StationaryCleaner().apply(tables.detections)), tables.recordings
    )


def peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recording's busiest frame window after stationary cleaning, to prioritize for viewing."""
    return activity.peak_activity(
        kept_boxes(StationaryCleaner().apply(Tables(spark, data_dir).detections))
    )
