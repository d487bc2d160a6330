"""Data profiling and exploration queries for detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from boxsift.functions.geometry import has_finite_geometry
from boxsift.operators.cleaners import StationaryCleaner
from boxsift.plans.exploration import explore
from boxsift.reports import profiling, sketches
from boxsift.schema import BOX_COLUMNS, REQUIRED_COLUMNS
from boxsift.sources.tables import Tables
from boxsift.workspace import new_scratch_path


def explore_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the shape and first rows, write the plot tables, and return the hexbin density of box corners."""
    return explore(
        spark,
        Tables(spark, data_dir).path("detections"),
        new_scratch_path(spark, "views"),
    ).views["density"]


def scan_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recordings into one DataFrame with the standard columns and types."""
    return Tables(spark, data_dir).detections


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hexbin density of box corners without building the other views."""
    return profiling.hexbin_density(Tables(spark, data_dir).detections)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profiling.dataset_shape(Tables(spark, data_dir).detections)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five boxes ordered by recording, frame and box index."""
    return profiling.preview(Tables(spark, data_dir).detections)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six standard columns, cast to double for plotting."""
    return profiling.select_numeric_columns(Tables(spark, data_dir).detections)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boxes with a null or NaN in their frame or geometry columns."""
    return profiling.drop_incomplete_rows(
        Tables(spark, data_dir).detections, REQUIRED_COLUMNS
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 500-bin histograms of box positions and sizes."""
    return profiling.column_histograms(Tables(spark, data_dir).detections)


def box_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all boxes as rectangles for an overlay plot, optionally colored by frame."""
    return profiling.box_overlay(Tables(spark, data_dir).detections)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, non-finite counts and summary statistics for each recording's standard columns."""
    return profiling.column_profile(Tables(spark, data_dir).detections)


def box_coverage_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raster per camera with the count and mean frame of the boxes covering each tile."""
    tables = Tables(spark, data_dir)
    return profiling.coverage_raster(tables.detections, tables.recordings)


def approx_geometry_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position and size quantiles per camera, for setting regions of interest and size thresholds."""
    tables = Tables(spark, data_dir)
    return sketches.geometry_quantiles(tables.detections, tables.recordings)


def approx_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct occupied cells and frames per camera and day from stored sketches mergeable over any period."""
    tables = Tables(spark, data_dir)
    sketch_dir = new_scratch_path(spark, "sketches")
    sketches.write_occupancy_sketches(tables.detections, tables.recordings, sketch_dir)
    return sketches.estimate_occupancy(spark, sketch_dir)


def overlay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample of boxes for plotting, stratified by recording and `is_removed`."""
    flagged_boxes = StationaryCleaner().apply(Tables(spark, data_dir).detections)
    plottable_boxes = flagged_boxes.filter(
        isnotnull("frame") & has_finite_geometry()
    ).select(*BOX_COLUMNS, "is_removed")
    return sketches.stratified_sample(plottable_boxes, ["source", "is_removed"])
