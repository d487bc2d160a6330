"""Reports that locate lens dirt and background objects for each camera."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    row_number,
    when,
)

from boxsift.functions.geometry import Grid
from boxsift.operators.catalogue import with_camera, with_known_camera
from boxsift.operators.cleaners import CompositeCleaner, StaticCellCleaner
from boxsift.operators.joins import lookup
from boxsift.operators.objects import merge_adjacent_cells
from boxsift.reports.streak_tables import cell_static_stats, static_cells
from boxsift.schema import CELL_KEY
from boxsift.workspace import materialize

CAMERA_CELL_KEY = ("camera_id", "gx", "gy")


def persistent_clutter(
    boxes: DataFrame,
    recordings: DataFrame,
    cleaner: StaticCellCleaner = StaticCellCleaner(),
    min_recordings: int = 2,
    min_share: float = 0.25,
) -> DataFrame:
    """Find cells flagged as static in many of a camera's recordings, and count their boxes in its other recordings."""
    sources = with_known_camera(
        cleaner.grid.place(boxes).select("source").distinct(), recordings
    )
    source_counts = materialize(
        sources.groupBy("camera_id").agg(count("*").alias("n_sources"))
    )
    is_static = col("n_static") > 0
    n_static_recordings = col("n_banned")
    cell_stats = (
        with_known_camera(
            cell_static_stats(cleaner.streaks(boxes), cleaner), recordings
        )
        .groupBy(*CAMERA_CELL_KEY)
        .agg(
            count_if(is_static).alias("n_banned"),
            F.sum(when(is_static, 0).otherwise(col("visitor_boxes"))).alias(
                "missed_boxes"
            ),
        )
    )
    is_persistent = (n_static_recordings >= min_recordings) & (
        n_static_recordings >= min_share * col("n_sources")
    )
    persistent_cells = lookup(cell_stats, source_counts, ["camera_id"]).filter(
        is_persistent
    )
    return persistent_cells.select(
        *CAMERA_CELL_KEY, "n_sources", "n_banned", "missed_boxes"
    )


def longest_streaks(
    boxes: DataFrame,
    recordings: DataFrame,
    top_n: int = 10,
    cleaner: CompositeCleaner = CompositeCleaner(),
) -> DataFrame:
    """Return the `top_n` longest streaks per camera. Each task keeps only its local top N before the shuffle."""
    streaks = with_camera(
        cleaner.streaks(boxes).filter(isnotnull("duration")), recordings
    )
    rank = row_number().over(
        Window.partitionBy("camera_id").orderBy(
            desc("duration"), *CELL_KEY, "start_frame"
        )
    )
    top_streaks = streaks.withColumn("place", rank).filter(col("place") <= top_n)
    return top_streaks.select(
        "camera_id",
        "place",
        *CELL_KEY,
        "start_frame",
        "duration",
        "n_boxes",
        cleaner.is_long().alias("is_long")
    )


def find_heavy_hitter_cells(
    boxes: DataFrame,
    recordings: DataFrame,
    grid: Grid = Grid(),
    share_denominator: int = 1000,
) -> DataFrame:
    """Return the camera cells that contain at least `1 / share_denominator` of all boxes.

    Key cardinality is bounded by cameras times cells regardless of box count, so exact partial
    aggregation before the shuffle is as cheap as a sketch, and `est_boxes` is exact.
    """
    cell_counts = materialize(
        with_camera(grid.place(boxes), recordings)
        .groupBy(*CAMERA_CELL_KEY)
        .agg(count("*").alias("est_boxes"))
    )
    return cell_counts.filter(
        col("est_boxes") * share_denominator
        >= cell_counts.agg(F.sum("est_boxes")).scalar()
    )


def clutter_regions(
    boxes: DataFrame, cleaner: StaticCellCleaner = StaticCellCleaner()
) -> DataFrame:
    """Merge adjacent static cells into one mask per clutter region."""
    masked_cells = static_cells(boxes, cleaner).withColumn(
        "n_boxes", col("static_boxes") + col("visitor_boxes")
    )
    return merge_adjacent_cells(masked_cells)
