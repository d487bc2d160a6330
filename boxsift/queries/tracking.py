"""Queries that track objects across frames and cell boundaries."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.operators import flights
from boxsift.operators.objects import find_border_objects
from boxsift.operators.refinements import witness_chains
from boxsift.operators.suppression import apply_nms
from boxsift.operators.tracks import summarize_tracks, track_points
from boxsift.reports import activity
from boxsift.sources.tables import Tables


def link_flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link mutual nearest neighbors in consecutive frames and return one row per track."""
    return summarize_tracks(track_points(Tables(spark, data_dir).detections))


def entrance_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks entering and leaving the camera's region of interest, per recording."""
    tables = Tables(spark, data_dir)
    return activity.entrance_traffic(
        link_flight_tracks(spark, data_dir), tables.recordings, tables.cameras
    )


def track_through_occlusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each box a flight and verdict, tracking through missed frames, duplicate detections and crossings."""
    return flights.FlightTracker().apply(Tables(spark, data_dir).detections)


def fill_missed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one box per frame for each retained flight, with its speed, interpolating missed detections."""
    return flights.fill_missed_frames(track_through_occlusion(spark, data_dir))


def suppress_double_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate boxes and flag redundant detections in each frame using non-maximum suppression."""
    return apply_nms(Tables(spark, data_dir).detections)


def merge_border_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that were split into multiple streaks by a cell boundary."""
    return find_border_objects(Tables(spark, data_dir).detections)


def rescue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short streaks and whether supporting detections transitively link each to a valid streak."""
    return witness_chains(Tables(spark, data_dir).detections)
