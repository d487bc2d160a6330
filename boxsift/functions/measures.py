"""Mergeable aggregates for counts, means and standard deviations.

Streaks are aggregated in chunks so that no task needs all of a streak's boxes. Each measure defines
its partial aggregates (`of_rows`), merge aggregates (`of_parts`) and final expression (`value`).
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Count:
    """The number of rows in which a boolean column is true."""

    column: str
    name: str

    def of_rows(self) -> list[Column]:
        return [count_if(self.column).alias(self.name)]

    def of_parts(self) -> list[Column]:
        return [F.sum(self.name).alias(self.name)]

    def value(self) -> Column:
        return col(self.name)


@dataclass(frozen=True)
class Mean:
    """The mean of a column. The column must not contain nulls."""

    column: str
    name: str

    def of_rows(self) -> list[Column]:
        return [F.sum(self.column).alias(f"{self.column}_sum")]

    def of_parts(self) -> list[Column]:
        return [F.sum(f"{self.column}_sum").alias(f"{self.column}_sum")]

    def value(self) -> Column:
        return col(f"{self.column}_sum") / col("n_boxes")


@dataclass(frozen=True)
class StdDev:
    """The sample standard deviation of a column, ignoring nulls; 0 for fewer than two values."""

    column: str
    name: str

    def _state(self) -> tuple[str, str, str]:
        return f"{self.column}_count", f"{self.column}_sum", f"{self.column}_scatter"

    def of_rows(self) -> list[Column]:
        count, total, m2 = self._state()
        return [
            F.count(self.column).alias(count),
            F.sum(self.column).alias(total),
            (var_pop(self.column) * F.count(self.column)).alias(m2),
        ]

    def of_parts(self) -> list[Column]:
        count, total, m2 = self._state()
        group_mean = try_divide(total, count)
        overall_mean = try_divide(F.sum(total), F.sum(count))
        # Compute sum(count * (group_mean - overall_mean) ** 2) in one pass. Unlike a difference of
        # sums of squares, the covariances are numerically stable when values are large and close together.
        between_ss = F.count(total) * (
            covar_pop(total, group_mean) - overall_mean * covar_pop(count, group_mean)
        )
        return [
            F.sum(count).alias(count),
            F.sum(total).alias(total),
            (F.sum(m2) + between_ss).alias(m2),
        ]

    def value(self) -> Column:
        count, _, m2 = map(col, self._state())
        return when(count > 1, sqrt(greatest(m2, lit(0.0)) / (count - 1))).otherwise(
            0.0
        )


Measure = Count | Mean | StdDev

MEAN_CENTER = (Mean("center_x", "avg_x"), Mean("center_y", "avg_y"))
POSITION_STDDEVS = (StdDev("x", "x_std"), StdDev("y", "y_std"))
WIDTH_STDDEV = StdDev("width", "w_std")
SIZE_STDDEVS = (WIDTH_STDDEV, StdDev("height", "h_std"))
ALL_STDDEVS = (*POSITION_STDDEVS, *SIZE_STDDEVS)


def stddev_below(name: str, limit: Column | float) -> Column:
    """True if the standard deviation is strictly below the limit.

    Depending on summation order, floating-point error can put a value that equals the limit slightly
    below it. Such values are treated as equal so that the result does not depend on row order.
    """
    return col(name) < limit * (1 - ROUNDING_TOLERANCE)
