"""Bounding box geometry: centers, grid cells and region-of-interest checks.

`x` and `y` are the top-left corner in pixels, and y increases downward.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, rint

from boxsift.functions.numeric import null_as_false, is_finite, is_non_finite
from boxsift.schema import GEOMETRY_COLUMNS, IMAGE_WIDTH


def center_x() -> Column:
    """Return the x coordinate of the box center."""
    return col("x") + col("width") / 2


def center_y() -> Column:
    """Return the y coordinate of the box center."""
    return col("y") + col("height") / 2


def with_centers(boxes: DataFrame) -> DataFrame:
    """Add `center_x` and `center_y`."""
    return boxes.withColumns({"center_x": center_x(), "center_y": center_y()})


def with_edges(boxes: DataFrame) -> DataFrame:
    """Add the box's left, top, right and bottom edges as `x0`, `y0`, `x1` and `y1`."""
    x, y = col("x"), col("y")
    return boxes.withColumns(
        {"x0": x, "y0": y, "x1": x + col("width"), "y1": y + col("height")}
    )


def has_finite_geometry() -> Column:
    """True if none of x, y, width and height is null, NaN or infinite."""
    return reduce(operator.and_, map(is_finite, GEOMETRY_COLUMNS))


def has_non_finite_geometry() -> Column:
    """True if any of x, y, width and height is NaN or infinite."""
    return reduce(operator.or_, map(is_non_finite, GEOMETRY_COLUMNS))


def has_area() -> Column:
    """True if the box has finite geometry and positive width and height."""
    return has_finite_geometry() & (col("width") > 0) & (col("height") > 0)


def has_cell() -> Column:
    """True if both `gx` and `gy` are non-null."""
    return isnotnull("gx") & isnotnull("gy")


@dataclass(frozen=True)
class Grid:
    """A square grid that bins boxes spatially to avoid pairwise matching.

    A box's cell index is its center plus the shift, divided by `size` and rounded half to even.
    `size` may be a column, which allows a different cell size per camera.
    """

    size: Column | int = 20
    shift_x: float = 0
    shift_y: float = 0

    def _rounded(self) -> dict[str, Column]:
        return {
            "gx": rint((center_x() + self.shift_x) / self.size),
            "gy": rint((center_y() + self.shift_y) / self.size),
        }

    def numbers(self) -> dict[str, Column]:
        """Return the cell indices `gx` and `gy`; each is null if undefined or outside the 32-bit range."""
        return {name: index.try_cast("int") for name, index in self._rounded().items()}

    def cell(self) -> dict[str, Column]:
        """Return expressions for the composite cell key: `source`, `gx` and `gy`."""
        return {"source": col("source"), **self.numbers()}

    def rejects(self) -> Column:
        """True for a corrupt box: NaN or infinite geometry, or a cell index that overflows 32 bits."""
        overflow_checks = [
            index.isNotNull() & index.try_cast("int").isNull()
            for index in self._rounded().values()
        ]
        return reduce(operator.or_, overflow_checks, has_non_finite_geometry())

    def place(self, boxes: DataFrame) -> DataFrame:
        """Add center coordinates and cell indices, dropping boxes without a valid cell."""
        return with_centers(boxes).withColumns(self.numbers()).filter(has_cell())


@dataclass(frozen=True)
class Region:
    """A region of interest with inclusive bounds and no bottom edge."""

    top: Column | float = 0
    left: Column | float = 0
    right: Column | float = IMAGE_WIDTH

    def excludes(self, x: Column, y: Column) -> Column:
        """True if the point is outside the region. A null result is treated as false."""
        return null_as_false((y < self.top) | (x < self.left) | (x > self.right))

    def excludes_corner(self) -> Column:
        """True if the box's top-left corner is outside the region. A null result is treated as false."""
        return self.excludes(col("x"), col("y"))
