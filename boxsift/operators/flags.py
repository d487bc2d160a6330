"""Join cell-level and streak-level flags back to their boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit

from boxsift.functions.geometry import Grid
from boxsift.operators.joins import lookup
from boxsift.operators.streaks import StreakFinder, StreakIndex
from boxsift.schema import CELL_KEY
from boxsift.workspace import materialize


def flag_by_cell(
    boxes: DataFrame, cells: DataFrame, grid: Grid, name: str
) -> DataFrame:
    """Add a boolean column `name` that is true for boxes in any of the given cells."""
    return flag_stored_cells(
        boxes, materialize(cells.select(*CELL_KEY).distinct()), grid, name
    )


def flag_stored_cells(
    boxes: DataFrame,
    cells: DataFrame,
    grid: Grid,
    name: str,
    slot_sizes: DataFrame | None = None,
    frame_bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Flag boxes like `flag_by_cell`, for cells that are already deduplicated and materialized.

    The boxes' materialized `slot_sizes` determine which cells to salt. `frame_bounds` gives the frame range of
    each cell's boxes, like the `frames` argument of `lookup`.
    """
    lookup_table = cells.select(
        *CELL_KEY,
        (array(*frame_bounds) if frame_bounds else lit(True)).alias("_listed")
    )
    lookup_bounds = (col("_listed")[0], col("_listed")[1]) if frame_bounds else None
    joined = lookup(
        boxes, lookup_table, grid.cell(), sizes=slot_sizes, frames=lookup_bounds
    )
    return joined.withColumn(name, isnotnull("_listed")).drop("_listed")


def flag_by_streak(
    boxes: DataFrame, streaks: DataFrame, grid: Grid, finder: StreakFinder, name: str
) -> DataFrame:
    """Add a boolean column `name` that is true for boxes in any of the streaks, which `finder` found on `grid`."""
    return flag_indexed_streaks(boxes, finder.index(streaks), grid, name)


def flag_indexed_streaks(
    boxes: DataFrame, index: StreakIndex, grid: Grid, name: str
) -> DataFrame:
    """Flag boxes like `flag_by_streak`, for streaks that are already indexed."""
    joined = index.select(lit(True).alias("_listed")).attach(boxes, grid.cell())
    return joined.withColumn(name, isnotnull("_listed")).drop("_listed")
