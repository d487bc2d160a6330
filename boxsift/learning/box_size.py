"""Regress box size on vertical position: objects lower in the image are closer and appear larger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    regr_intercept,
    regr_slope,
    sqrt,
)

from boxsift.functions.geometry import center_y, has_area
from boxsift.operators.catalogue import with_known_camera
from boxsift.operators.joins import lookup
from boxsift.workspace import materialize

RESIDUAL_TOLERANCE = 1e-9


def fit_box_size(
    boxes: DataFrame, recordings: DataFrame, min_boxes: int = 30, rmse_factor: float = 3
) -> DataFrame:
    """Fit a least-squares regression of box size on vertical position per camera, and count outliers.

    A box's size is the square root of its area. A box is an outlier if its absolute residual
    exceeds `rmse_factor` times the root mean squared error.
    """
    size = sqrt(col("width") * col("height"))
    valid_boxes = with_known_camera(boxes.filter(has_area()), recordings)
    points = materialize(
        valid_boxes.select("camera_id", size.alias("size"), center_y().alias("level"))
    )
    coefficients = materialize(
        points.groupBy("camera_id")
        .agg(
            count("*").alias("n_boxes"),
            regr_intercept("size", "level").alias("intercept"),
            regr_slope("size", "level").alias("slope"),
            (F.min("level") < F.max("level")).alias("has_two_levels"),
        )
        .filter((col("n_boxes") >= min_boxes) & col("has_two_levels"))
        .drop("has_two_levels")
    )
    residual = col("size") - (col("intercept") + col("slope") * col("level"))
    rmse = sqrt(avg(residual * residual)).alias("rmse")
    models = materialize(
        lookup(points, coefficients, ["camera_id"], "inner")
        .groupBy(*coefficients.columns)
        .agg(rmse)
    )
    is_outlier = F.abs(residual) > rmse_factor * col("rmse") + RESIDUAL_TOLERANCE
    joined = lookup(points, models, ["camera_id"], "inner")
    return joined.groupBy(*models.columns).agg(count_if(is_outlier).alias("n_outliers"))
