"""Streak and cell diagnostics that explain the cleaners' removal decisions.

Unless noted otherwise, these reports skip boxes without a grid cell instead of failing their recording.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from boxsift.functions.geometry import Grid
from boxsift.functions.measures import ALL_STDDEVS, MEAN_CENTER
from boxsift.operators.cleaners import (
    CompositeCleaner,
    StaticCellCleaner,
    StationaryCleaner,
    VanishingCleaner,
)
from boxsift.operators.gaps import with_frame_gaps
from boxsift.operators.shards import SHARD, compute_recording_stats
from boxsift.operators.streaks import StreakFinder
from boxsift.schema import CELL_KEY, STREAK_KEY
from boxsift.workspace import materialize

FRAME_RANGE_COLUMNS = ("start_frame", "end_frame")


def assign_streaks(
    boxes: DataFrame, grid: Grid = Grid(), max_gap: int = 20
) -> DataFrame:
    """Return every box that has a grid cell, with its center, cell, `diff`, `is_new_group` and `streak_id`."""
    gridded_boxes = grid.place(boxes)
    finder = StreakFinder(max_gap)
    recording_stats = compute_recording_stats(boxes)
    streaks, slots = finder.find_by_recording(gridded_boxes, recording_stats)
    boxes_with_gaps = with_frame_gaps(
        grid.place(recording_stats.gather(boxes)), grid, max_gap, gridded_boxes
    )
    return (
        finder.index(streaks, "streak_id", slots=slots)
        .attach(boxes_with_gaps)
        .drop(SHARD)
    )


def streak_summary(
    boxes: DataFrame, grid: Grid = Grid(), max_gap: int = 30
) -> DataFrame:
    """Return each streak's frame range, duration, box count and mean center."""
    streaks = StreakFinder(max_gap, MEAN_CENTER).find(grid.place(boxes))
    return streaks.select(
        *STREAK_KEY,
        *FRAME_RANGE_COLUMNS,
        "duration",
        col("n_boxes").alias("frame_count"),
        "avg_x",
        "avg_y"
    )


def streak_spread(
    boxes: DataFrame, cleaner: StationaryCleaner = StationaryCleaner()
) -> DataFrame:
    """Compute the standard deviations of box corner and size per streak, and flag stationary streaks."""
    streaks = StreakFinder(cleaner.max_gap, ALL_STDDEVS).find(cleaner.grid.place(boxes))
    stddev_columns = (measure.name for measure in ALL_STDDEVS)
    return streaks.select(
        *STREAK_KEY,
        "duration",
        *stddev_columns,
        cleaner.is_stationary().alias("is_stationary")
    )


def cell_static_stats(streaks: DataFrame, cleaner: StaticCellCleaner) -> DataFrame:
    """Compute each cell's static streak count, first static frame, and static and non-static box counts."""
    is_static = cleaner.is_static()
    n_boxes = col("n_boxes")
    return streaks.groupBy(*CELL_KEY).agg(
        count_if(is_static).alias("n_static"),
        F.min(when(is_static, col("start_frame"))).alias("first_frame"),
        F.sum(when(is_static, n_boxes).otherwise(0)).alias("static_boxes"),
        F.sum(when(is_static, 0).otherwise(n_boxes)).alias("visitor_boxes"),
    )


def static_cells(
    boxes: DataFrame, cleaner: StaticCellCleaner = StaticCellCleaner()
) -> DataFrame:
    """Return statistics for the cells excluded as static, including the non-static boxes removed with them."""
    return cell_static_stats(cleaner.streaks(boxes), cleaner).filter(
        col("n_static") > 0
    )


def vanishing_streaks(
    boxes: DataFrame, cleaner: VanishingCleaner = VanishingCleaner()
) -> DataFrame:
    """Return long-lived streaks with the start frame of the next streak in the same cell."""
    long_streaks = cleaner.streaks(boxes).filter(cleaner.is_lasting())
    return long_streaks.select(
        *STREAK_KEY,
        *FRAME_RANGE_COLUMNS,
        "next_streak_start",
        cleaner.is_vanishing().alias("is_vanishing")
    )


def cell_recurrence(
    boxes: DataFrame, cleaner: CompositeCleaner = CompositeCleaner()
) -> DataFrame:
    """Count the streaks and boxes in each cell, and flag hotspots."""
    counts = count("*").alias("recurrence_count"), F.sum("n_boxes").alias("n_boxes")
    return (
        cleaner.streaks(boxes)
        .groupBy(*CELL_KEY)
        .agg(*counts)
        .withColumn("is_hotspot", cleaner.is_hotspot())
    )


def rescue_streaks(
    boxes: DataFrame, cleaner: CompositeCleaner = CompositeCleaner()
) -> DataFrame:
    """Return short streaks with their count of nearby supporting detections, `n_witnesses`."""
    short_streaks = materialize(
        cleaner.streaks(boxes)
        .filter(cleaner.is_short())
        .select(*STREAK_KEY, *FRAME_RANGE_COLUMNS, "avg_x", "avg_y")
    )
    counts = (
        cleaner.witnesses(short_streaks, boxes)
        .groupBy(*STREAK_KEY)
        .agg(count("*").alias("n_witnesses"))
    )
    joined = short_streaks.join(counts.hint("merge"), list(STREAK_KEY), "left").fillna(
        {"n_witnesses": 0}
    )
    return joined.select(
        *STREAK_KEY,
        *FRAME_RANGE_COLUMNS,
        "n_witnesses",
        (col("n_witnesses") > 0).alias("is_rescued")
    )


def composite_removals(
    boxes: DataFrame, cleaner: CompositeCleaner = CompositeCleaner()
) -> DataFrame:
    """Return the streaks the composite cleaner removes, with all removal reasons. Failed recordings are excluded."""
    usable = cleaner.usable(boxes)
    return cleaner.explain(cleaner.streaks(usable), usable).select(
        *STREAK_KEY, "n_boxes", "is_noise", "is_long", "in_hotspot"
    )
