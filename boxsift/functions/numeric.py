"""Numeric helpers that safely handle nulls, NaN, infinities and frame number overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

MAX_BIGINT = 2**63 - 1
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_finite(value: Column | str) -> Column:
    """True unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def is_non_finite(value: Column | str) -> Column:
    """True for NaN and infinite values, false for finite values and null."""
    return isnotnull(value) & ~is_finite(value)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(name), col(name))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor, avoiding the precision loss of floating-point division."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def frames_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, saturating on overflow; null if either is null."""
    both_not_null = isnotnull(start) & isnotnull(end)
    return when(both_not_null, coalesce(try_subtract(end, start), lit(MAX_BIGINT)))


def shift_frame(frame: Column | str, offset: Column | int) -> Column:
    """Return `frame` plus `offset`, clamped to the bigint range."""
    bound = when(lit(offset) < 0, -MAX_BIGINT - 1).otherwise(MAX_BIGINT)
    return when(isnotnull(frame), coalesce(try_add(frame, lit(offset)), bound))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, or 0 if the total is 0."""
    return when(total == 0, 0.0).otherwise(100.0 * part / total)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
