"""Parameter sweeps and diagnostics for threshold tuning."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.reports import tuning
from boxsift.sources.tables import Tables


def static_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and boxes that each pair of duration and size thresholds would mask."""
    return tuning.static_threshold_sweep(Tables(spark, data_dir).detections)


def grid_and_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaks and hotspots for each combination of grid size and maximum gap."""
    return tuning.grid_and_gap_sweep(Tables(spark, data_dir).detections)


def rescue_reach_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the short streaks rescued by each combination of distance and frame tolerance."""
    return tuning.rescue_tolerance_sweep(Tables(spark, data_dir).detections)


def frame_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's distribution of frame gaps within cells, for tuning the maximum gap and lookahead."""
    tables = Tables(spark, data_dir)
    return tuning.frame_gap_distribution(tables.detections, tables.recordings)


def grid_shift_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the stationary cleaner's decisions change when the grid is shifted."""
    return tuning.grid_shift_sensitivity(Tables(spark, data_dir).detections)
