"""Validate raw boxes and quarantine invalid rows before cleaning."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from boxsift.functions.geometry import has_non_finite_geometry
from boxsift.schema import GEOMETRY_COLUMNS, IMAGE_HEIGHT, IMAGE_WIDTH, require_columns
from boxsift.sources.store import TablePart, RecordingStore
from boxsift.workspace import materialize


def validation_status() -> Column:
    """Return the name of the first validation check that a box fails, or "ok"."""
    x, y, width, height = map(col, GEOMETRY_COLUMNS)
    return (
        when(has_non_finite_geometry(), "non_finite")
        .when(reduce(operator.or_, map(isnull, GEOMETRY_COLUMNS)), "null_geometry")
        .when(isnull("frame") | (col("frame") < 0), "bad_frame")
        .when((width <= 0) | (height <= 0), "empty_box")
        .when(
            (x >= IMAGE_WIDTH)
            | (y >= IMAGE_HEIGHT)
            | (x + width <= 0)
            | (y + height <= 0),
            "off_image",
        )
        .otherwise("ok")
    )


def validate_boxes(boxes: DataFrame, store: RecordingStore) -> DataFrame:
    """Write the "valid" and "quarantine" tables, and return row and duplicate counts per recording and verdict."""
    require_columns(boxes)
    validated = boxes.withColumn("verdict", validation_status())
    row_structs = validated.select("source", "verdict", struct("*").alias("row"))
    distinct_rows = row_structs.groupBy("source", "verdict", "row").count()
    n_rows = F.sum("count")
    counts = materialize(
        distinct_rows.groupBy("source", "verdict").agg(
            n_rows.alias("n_rows"), (n_rows - count("*")).alias("n_repeats")
        )
    )
    is_valid = col("verdict") == "ok"
    report = counts.groupBy("source").agg(
        lit("ok").alias("status"),
        F.sum("n_rows").alias("total"),
        F.sum(when(is_valid, 0).otherwise(col("n_rows"))).alias("quarantined"),
    )
    valid_part = TablePart(
        "valid",
        validated.filter(is_valid).drop("verdict"),
        report.filter("total > quarantined"),
    )
    store.publish(
        [
            valid_part,
            TablePart(
                "quarantine",
                validated.filter(~is_valid),
                report.filter("quarantined > 0"),
            ),
        ],
        report,
    )
    return counts
