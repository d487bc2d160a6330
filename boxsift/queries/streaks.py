"""Queries that expose the intermediate steps of the cleaning rules, for inspection and custom rules."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.functions.geometry import Grid, with_centers
from boxsift.operators import flags
from boxsift.operators.cleaners import (
    CompositeCleaner,
    StaticCellCleaner,
    VanishingCleaner,
)
from boxsift.operators.gaps import cell_hits
from boxsift.reports import streak_tables
from boxsift.schema import BOX_COLUMNS, STREAK_KEY
from boxsift.sources.tables import Tables


def box_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add center coordinates to each box."""
    return with_centers(_read_boxes(spark, data_dir))


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add grid cell indices to each box, or nulls where they cannot be derived from its geometry."""
    return _read_boxes(spark, data_dir).withColumns(Grid().numbers())


def flag_outside_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `outside_roi` to each box, using the static-cell cleaner's region of interest."""
    return _read_boxes(spark, data_dir).withColumn(
        "outside_roi", StaticCellCleaner().is_outside()
    )


def frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell and occupied frame, with the gap since the cell's previous occupied frame."""
    return cell_hits(Grid().place(_read_boxes(spark, data_dir)), Grid())


def assign_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the center, grid cell, frame gap and streak ID to each box."""
    return streak_tables.assign_streaks(_read_boxes(spark, data_dir))


def streak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak's frame range, box count and mean position."""
    return streak_tables.streak_summary(_read_boxes(spark, data_dir))


def streak_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak's position and size standard deviations, and whether it is stationary."""
    return streak_tables.streak_spread(_read_boxes(spark, data_dir))


def next_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak with the start frame of the next streak in the same cell."""
    streaks = VanishingCleaner().streaks(_read_boxes(spark, data_dir))
    return streaks.select(
        *STREAK_KEY, *streak_tables.FRAME_RANGE_COLUMNS, "next_streak_start"
    )


def stationary_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sustained streaks that barely move."""
    return streak_spread(spark, data_dir).filter("is_stationary").drop("is_stationary")


def short_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks short enough to be potential noise."""
    return streak_summary(spark, data_dir).filter(CompositeCleaner().is_short())


def long_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks long enough to be classified as background or dust."""
    return streak_summary(spark, data_dir).filter(CompositeCleaner().is_long())


def static_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's static cells with supporting statistics and the non-static boxes lost by masking them."""
    return streak_tables.static_cells(_read_boxes(spark, data_dir))


def vanishing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sustained streaks, flagging those not soon followed by another streak in the same cell."""
    return streak_tables.vanishing_streaks(_read_boxes(spark, data_dir))


def cell_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's streak count and whether it is a hotspot."""
    return streak_tables.cell_recurrence(_read_boxes(spark, data_dir))


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells whose recurrence count exceeds the hotspot threshold."""
    return cell_recurrence(spark, data_dir).filter("is_hotspot").drop("is_hotspot")


def flag_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the cell-level hotspot flag to each box as `in_hotspot`."""
    return flags.flag_by_cell(
        _read_boxes(spark, data_dir),
        hotspot_cells(spark, data_dir),
        Grid(),
        "in_hotspot",
    )


def flag_by_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the long-streak flag to each box as `is_background`."""
    boxes = _read_boxes(spark, data_dir)
    cleaner = CompositeCleaner()
    return flags.flag_by_streak(
        boxes,
        cleaner.streaks(boxes).filter(cleaner.is_long()),
        cleaner.grid,
        cleaner.finder,
        "is_background",
    )


def rescue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each short streak's witnesses (nearby supporting detections) to distinguish fast objects from noise."""
    return streak_tables.rescue_streaks(_read_boxes(spark, data_dir))


def composite_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks removed by the composite cleaner, with all removal reasons."""
    return streak_tables.composite_removals(_read_boxes(spark, data_dir))


def _read_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).detections.select(*BOX_COLUMNS)
