"""Removal statistics per recording, per camera and day, and per grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    when,
)

from boxsift.functions.geometry import has_cell
from boxsift.functions.numeric import percent, utc_date
from boxsift.operators.catalogue import with_camera, with_known_camera
from boxsift.operators.cleaners import CompositeCleaner
from boxsift.operators.joins import lookup
from boxsift.operators.ordered import median_of_fractions
from boxsift.schema import CELL_KEY
from boxsift.workspace import materialize

CORRUPT_GEOMETRY_ERROR = "geometry is NaN, infinite or too far out to have a cell"
ROLLUP_LEVELS = {0b000: "day", 0b001: "camera", 0b011: "site", 0b111: "all"}
RATE_TOLERANCE = 1e-9


def count_removals(flagged_boxes: DataFrame, is_corrupt: Column) -> DataFrame:
    """Count `total` and `removed` boxes per recording from `is_removed`, and set `failed` if any box is corrupt."""
    return flagged_boxes.groupBy("source").agg(
        count("*").alias("total"),
        count_if("is_removed").alias("removed"),
        bool_or(is_corrupt).alias("failed"),
    )


def with_status(counts: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Turn the result of `count_removals` into a report with `status`, `removed_pct` and `error`.

    A recording that appears only in `expected` is "empty", unless it has an `error` in that table.
    Metrics are null for failed recordings.
    """
    if expected is not None:
        counts = counts.join(expected, "source", "full")
    existing_error = col("error") if "error" in counts.columns else lit(None)
    error = coalesce(existing_error, when(col("failed"), CORRUPT_GEOMETRY_ERROR))
    total, removed = (
        when(error.isNull(), coalesce(name, lit(0))) for name in ("total", "removed")
    )
    return counts.select(
        *(
            name
            for name in counts.columns
            if name not in ("total", "removed", "failed", "error")
        ),
        when(error.isNotNull(), "error")
        .when(total == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        total.alias("total"),
        removed.alias("removed"),
        percent(removed, total).alias("removed_pct"),
        error.alias("error"),
    )


def removal_counts(
    boxes: DataFrame, cleaner: CompositeCleaner, group_by: Sequence[str] = ("source",)
) -> DataFrame:
    """Count `total` and `removed` boxes in the usable recordings, by recording or by cell.

    Removed streaks already include their box count, which avoids a join back to the boxes.
    """
    usable = cleaner.usable(boxes)
    box_counts = usable.withColumns(cleaner.grid.numbers()).select(
        *group_by, lit(1).alias("total"), lit(0).alias("removed")
    )
    removed = cleaner.judge(cleaner.streaks(usable), usable).select(
        *group_by, lit(0), "n_boxes"
    )
    return (
        box_counts.union(removed)
        .groupBy(*group_by)
        .agg(F.sum("total").alias("total"), F.sum("removed").alias("removed"))
    )


def removal_rollup(
    boxes: DataFrame,
    recordings: DataFrame,
    cameras: DataFrame,
    cleaner: CompositeCleaner = CompositeCleaner(),
) -> DataFrame:
    """Roll up removals by site, camera and recording date. `level` distinguishes subtotals from null keys."""
    dated_counts = with_camera(
        removal_counts(boxes, cleaner),
        recordings.withColumn("day", utc_date("started_at")),
        "day",
    )
    level = coalesce(
        *(when(grouping_id() == mask, name) for mask, name in ROLLUP_LEVELS.items())
    )
    totals = (
        lookup(dated_counts, cameras.select("camera_id", "site"), ["camera_id"])
        .rollup("site", "camera_id", "day")
        .agg(
            level.alias("level"),
            count("*").alias("n_sources"),
            F.sum("total").alias("total"),
            F.sum("removed").alias("removed"),
        )
    )
    removed_pct = percent(col("removed"), col("total")).alias("removed_pct")
    return totals.select(
        "level",
        "site",
        "camera_id",
        "day",
        "n_sources",
        "total",
        "removed",
        removed_pct,
    )


def removal_rate_outliers(
    boxes: DataFrame,
    recordings: DataFrame,
    cleaner: CompositeCleaner = CompositeCleaner(),
    max_deviations: float = 5,
    min_recordings: int = 5,
) -> DataFrame:
    """Flag recordings with outlying removal rates, using their camera's median and median absolute deviation (MAD)."""
    counts = with_known_camera(removal_counts(boxes, cleaner), recordings)
    rates = materialize(
        counts.select(
            "source", "camera_id", (col("removed") / col("total")).alias("rate")
        )
    )
    medians = materialize(
        median_of_fractions(rates, ["camera_id"], "rate", "median_rate")
    )
    deviations = lookup(rates, medians, ["camera_id"]).withColumn(
        "deviation", F.abs(col("rate") - col("median_rate"))
    )
    camera_mads = materialize(
        median_of_fractions(deviations, ["camera_id"], "deviation", "mad").drop(
            "n_rows"
        )
    )
    exceeds_threshold = col("deviation") > max_deviations * col("mad") + RATE_TOLERANCE
    is_outlier = (col("n_rows") >= min_recordings) & exceeds_threshold
    rate_stats = lookup(deviations, camera_mads, ["camera_id"])
    return rate_stats.select(
        "source",
        "camera_id",
        "rate",
        "median_rate",
        "mad",
        is_outlier.alias("is_outlier"),
    )


def density_before_after(
    boxes: DataFrame,
    recordings: DataFrame,
    cleaner: CompositeCleaner = CompositeCleaner(),
) -> DataFrame:
    """Count boxes per camera and grid cell before and after cleaning, to check that only false positives were removed."""
    cells = removal_counts(boxes, cleaner, CELL_KEY).filter(has_cell())
    total, removed = F.sum("total"), F.sum("removed")
    return (
        with_camera(cells, recordings)
        .groupBy("camera_id", "gx", "gy")
        .agg(
            total.alias("n_before"),
            (total - removed).alias("n_after"),
            count("*").alias("n_sources"),
            (removed / total).alias("removed_share"),
        )
    )
