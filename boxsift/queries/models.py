"""Queries that fit models to detections and review labels."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.learning import box_size, clusters, false_detections, thresholds, zones
from boxsift.operators.cleaners import StationaryCleaner, kept_boxes
from boxsift.sources.tables import Tables
from boxsift.workspace import new_scratch_path


def learn_false_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each box's false detection probability from streak features, training on the earlier reviews."""
    tables = Tables(spark, data_dir)
    return false_detections.fit_false_detection_model(
        tables.detections, tables.box_reviews, new_scratch_path(spark, "model")
    )


def learn_stationary_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stationary cleaner's three thresholds to each camera's reviewed boxes."""
    tables = Tables(spark, data_dir)
    return thresholds.fit_stationary_limits(
        tables.detections, tables.box_reviews, tables.recordings
    )


def cluster_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sustained streaks into four clusters by behavior."""
    return clusters.cluster_streaks(
        Tables(spark, data_dir).detections, new_scratch_path(spark, "model")
    )


def learn_activity_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three activity zones to each camera's cleaned boxes, as a basis for its region of interest."""
    tables = Tables(spark, data_dir)
    return zones.fit_activity_zones(
        kept_boxes(StationaryCleaner().apply(tables.detections)), tables.recordings
    )


def learn_box_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the size of cleaned boxes on their vertical position and count outliers, per camera."""
    tables = Tables(spark, data_dir)
    return box_size.fit_box_size(
        kept_boxes(StationaryCleaner().apply(tables.detections)), tables.recordings
    )
