"""Profile raw boxes and build the tables for histograms, density maps and overlays."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_subtract,
    when,
)

from boxsift.functions.geometry import has_finite_geometry, with_edges
from boxsift.functions.numeric import finite_or_null, is_finite, is_non_finite
from boxsift.operators.catalogue import with_camera
from boxsift.schema import (
    BOX_COLUMNS,
    GEOMETRY_COLUMNS,
    IMAGE_HEIGHT,
    IMAGE_WIDTH,
    STANDARD_COLUMNS,
    require_columns,
)

# Keeps the leftmost and rightmost corners off the lattice's edge.
HEXAGON_PADDING = 1e-9


def dataset_shape(boxes: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return boxes.agg(
        count("*").alias("n_rows"), lit(len(boxes.columns)).alias("n_columns")
    )


def preview(boxes: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first rows, sorted by recording, frame and box so that the result is deterministic."""
    sort_columns = [
        name
        for name in (*BOX_COLUMNS, "confidence", "received_at")
        if name in boxes.columns
    ]
    return boxes.orderBy(*map(asc_nulls_last, sort_columns)).limit(n_rows)


def select_numeric_columns(
    boxes: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Select `columns` as doubles, skipping any that are missing."""
    return boxes.select(
        *(col(name).cast("double") for name in columns if name in boxes.columns)
    )


def drop_incomplete_rows(boxes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns`."""
    require_columns(boxes, columns)
    return boxes.dropna(subset=list(columns))


def hexbin_density(
    boxes: DataFrame, gridsize: int = 100, min_count: int = 1
) -> DataFrame:
    """Count box corners in hexagonal bins, with `gridsize` bins across the corners' x range.

    The bin centers form two rectangular lattices, offset by half a step, and each corner is assigned to
    the nearer of its two candidates (Carr et al., "Scatterplot Matrix Techniques for Large N",
    1987). `hx` and `hy` are twice the center in lattice steps; `hex_x` and `hex_y` are in pixels.
    """
    corners = boxes.filter(is_finite("x") & is_finite("y"))
    ranges = _compute_ranges(corners, ("x", "y"))
    (left, right), (top, bottom) = ranges["x"], ranges["y"]
    left, right = left - HEXAGON_PADDING * (right - left), right + HEXAGON_PADDING * (
        right - left
    )
    n_bins_x = gridsize
    n_bins_y = max(1, int(gridsize / math.sqrt(3)))

    u, v = col("u"), col("v")
    base_center = (rint(u), rint(v))
    offset_center = (floor(u) + 0.5, floor(v) + 0.5)

    def squared_distance(center: tuple[Column, Column]) -> Column:
        du, dv = u - center[0], v - center[1]
        return du * du + 3 * (dv * dv)

    is_base_nearer = squared_distance(base_center) < squared_distance(offset_center)
    hx, hy = (
        (2 * when(is_base_nearer, base).otherwise(offset)).cast("int")
        for base, offset in zip(base_center, offset_center)
    )
    return (
        corners.select(
            (_min_max_scale("x", left, right) * n_bins_x).alias("u"),
            (_min_max_scale("y", top, bottom) * n_bins_y).alias("v"),
        )
        .groupBy(hx.alias("hx"), hy.alias("hy"))
        .count()
        .filter(col("count") >= min_count)
        .select(
            "hx",
            "hy",
            (left + col("hx") / 2 * (right - left) / n_bins_x).alias("hex_x"),
            (top + col("hy") / 2 * (bottom - top) / n_bins_y).alias("hex_y"),
            col("count").alias("n"),
        )
    )


def column_histograms(
    boxes: DataFrame, columns: Sequence[str] = GEOMETRY_COLUMNS, n_bins: int = 500
) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, omitting empty bins."""
    ranges = _compute_ranges(boxes, columns)

    def assign_bin(name: str) -> Column:
        bin_index = least(
            floor(_min_max_scale(name, *ranges[name]) * n_bins), lit(n_bins - 1)
        )
        return when(is_finite(name), bin_index.cast("int"))

    def get_by_column_index(values: Sequence[object]) -> Column:
        return get(lit(list(values)), "place")

    low, high = (get_by_column_index(bounds) for bounds in zip(*ranges.values()))
    binned = boxes.select(
        posexplode(array(*map(assign_bin, columns))).alias("place", "bin")
    ).dropna()
    return (
        binned.groupBy("place", "bin")
        .count()
        .select(
            get_by_column_index(columns).alias("column_name"),
            "bin",
            (low + col("bin") * (high - low) / n_bins).alias("lo"),
            (low + (col("bin") + 1) * (high - low) / n_bins).alias("hi"),
            col("count").alias("n"),
        )
    )


def box_overlay(boxes: DataFrame, by_frame: bool = True) -> DataFrame:
    """Return one unclipped rectangle per finite box. `by_frame` adds `frame_norm`, the frame scaled to [0, 1]."""
    require_columns(
        boxes, ("frame", *GEOMETRY_COLUMNS) if by_frame else GEOMETRY_COLUMNS
    )
    key_columns = [
        name for name in ("source", "frame", "box_index") if name in boxes.columns
    ]
    rectangles = with_edges(boxes.filter(has_finite_geometry())).select(
        *key_columns, "x0", "y0", "x1", "y1"
    )
    if not by_frame:
        return rectangles
    min_frame, max_frame = (
        bound or 0 for bound in rectangles.agg(F.min("frame"), F.max("frame")).first()
    )
    frame_offset = coalesce(
        try_subtract("frame", lit(min_frame)), col("frame") - float(min_frame)
    )
    return rectangles.withColumn(
        "frame_norm", frame_offset / float(max(max_frame - min_frame, 1))
    )


def column_profile(
    boxes: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Profile each column per recording: null and non-finite counts, and min, max, mean and stddev of finite values."""

    def build_profile(name: str) -> Column:
        value = finite_or_null(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(is_non_finite(name)).alias("n_non_finite"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            when(count(value) == 1, 0.0)
            .otherwise(stddev_samp(value))
            .alias("std_value"),
        )

    numeric_df = boxes.select("source", *(col(name).cast("double") for name in columns))
    profiles = numeric_df.groupBy("source").agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles.select("source", inline("profiles"))


def coverage_raster(
    boxes: DataFrame, recordings: DataFrame, tile_size: int = 8
) -> DataFrame:
    """Compute the count and mean frame of the boxes covering each image tile's midpoint, per camera.

    Uses a 2D difference array instead of exploding boxes into tiles. Each box adds a signed count at its four
    corners, and prefix sums along both axes give the coverage, so the cost does not depend on box size.
    """

    def explode_edges(
        start_column: str, size_column: str, image_size: int, axis: str
    ) -> Column:
        def build_tile_edge(pixel: Column, sign: int) -> Column:
            clamped = least(greatest(pixel, lit(0.0)), lit(float(image_size)))
            tile = ceil((clamped - tile_size / 2) / tile_size).cast("int")
            return struct(tile.alias(axis), lit(sign).alias(f"{axis}_sign"))

        return inline(
            array(
                build_tile_edge(col(start_column), 1),
                build_tile_edge(col(start_column) + col(size_column), -1),
            )
        )

    valid_boxes = boxes.filter(
        has_finite_geometry() & (col("width") > 0) & (col("height") > 0)
    )
    sign = col("tx_sign") * col("ty_sign")
    corner_deltas = (
        with_camera(valid_boxes, recordings)
        .select("*", explode_edges("x", "width", IMAGE_WIDTH, "tx"))
        .select("*", explode_edges("y", "height", IMAGE_HEIGHT, "ty"))
        .groupBy("camera_id", "tx", "ty")
        .agg(
            F.sum(sign).alias("n_boxes"),
            F.sum(when(isnotnull("frame"), sign)).alias("n_framed"),
            # Use decimals so that the signed sums cancel exactly regardless of the number of boxes.
            F.sum(col("frame").cast("decimal(19, 0)") * sign).alias("frame_sum"),
        )
    )
    tiles = _prefix_sum_tiles(
        _prefix_sum_tiles(corner_deltas, "tx", "ty"), "ty", "tx"
    ).filter(col("n_boxes") > 0)
    mean_frame = try_divide(col("frame_sum").cast("double"), "n_framed")
    return tiles.select(
        "camera_id", "tx", "ty", "n_boxes", mean_frame.alias("mean_frame")
    )


def _prefix_sum_tiles(
    deltas: DataFrame, sum_axis: str, partition_axis: str
) -> DataFrame:
    """Compute prefix sums along `sum_axis` and forward-fill each sum up to the next delta."""
    window = Window.partitionBy("camera_id", partition_axis).orderBy(sum_axis)
    sums = {
        name: F.sum(name).over(window) for name in ("n_boxes", "n_framed", "frame_sum")
    }
    cumulative = deltas.withColumns(
        {**sums, "next_change": lead(sum_axis).over(window)}
    )
    return cumulative.withColumn(
        sum_axis, explode(sequence(sum_axis, col("next_change") - 1))
    ).drop("next_change")


def _compute_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's finite min and max, padded by 0.5 on each side if they are equal."""
    min_max_row = df.agg(
        *(array(F.min(value), F.max(value)) for value in map(finite_or_null, columns))
    ).first()
    bounds = ((low or 0.0, high or 0.0) for low, high in min_max_row)
    return dict(
        zip(
            columns,
            (
                (low, high) if low < high else (low - 0.5, high + 0.5)
                for low, high in bounds
            ),
        )
    )


def _min_max_scale(name: str, low: float, high: float) -> Column:
    return coalesce(try_divide(col(name) - low, lit(high - low)), lit(0.0))
