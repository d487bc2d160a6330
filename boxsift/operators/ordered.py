"""Order-dependent statistics for groups that are too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, ceil, col, floor, isnotnull

from boxsift.functions.numeric import floor_div
from boxsift.operators.joins import lookup
from boxsift.workspace import materialize

BLOCK_WIDTH = 16_384
MEDIAN_BUCKETS = 65_536


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    values: Mapping[str, Column],
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add the running maximum of each of `values` within its group, excluding the current row.

    `position` defines the order and must be a non-null integer, unique within a group. Rows are sorted
    only within blocks of `block_width` positions; a seed row at the start of each block carries the
    maxima of all preceding blocks. `rows` is read twice.
    """

    def preceding_max_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in values
        }

    rows_with_block = rows.withColumns(
        {"_position": position, "_block": floor_div(position, block_width), **values}
    )
    seed_rows = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(*(F.max(name).alias(name) for name in values))
        .withColumns(preceding_max_exprs(Window.partitionBy(*keys).orderBy("_block")))
        .dropna(how="all", subset=list(values))
    )
    return (
        rows_with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            preceding_max_exprs(
                Window.partitionBy(*keys, "_block").orderBy(
                    asc_nulls_first("_position")
                )
            )
        )
        .filter(isnotnull("_position"))
        .drop("_position", "_block")
    )


def median_of_fractions(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of a column of values in [0, 1], returning one row per group with its `n_rows`.

    A histogram locates the one or two buckets that contain the middle ranks; only the distinct values
    in those buckets are sorted. `rows` is read twice.
    """
    bucketed = rows.select(
        *keys, value_col, floor(col(value_col) * MEDIAN_BUCKETS).alias("bucket")
    )
    mid_rank = (col("n_rows") + 1) / 2
    contains_median = (col("n_below") < ceil(mid_rank)) & (
        col("n_below") + col("count") >= floor(mid_rank)
    )

    def count_below(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .withColumns(
            {
                "n_rows": F.sum("count").over(group_window),
                "n_below": count_below(group_window.orderBy("bucket")),
            }
        )
        .filter(contains_median)
        .drop("count")
    )
    return (
        lookup(bucketed, materialize(median_buckets), [*keys, "bucket"], "inner")
        .groupBy(*keys, "bucket", "n_rows", "n_below", value_col)
        .count()
        .withColumn(
            "n_below",
            col("n_below")
            + count_below(Window.partitionBy(*keys, "bucket").orderBy(value_col)),
        )
        .filter(contains_median)
        .groupBy(*keys, "n_rows")
        .agg(avg(value_col).alias(name))
    )
