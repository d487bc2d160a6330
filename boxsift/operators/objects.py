"""Reconstruct regions and objects that are split across grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    rint,
    sequence,
    struct,
    try_add,
)

from boxsift.functions.geometry import Grid
from boxsift.functions.measures import MEAN_CENTER
from boxsift.operators.graphs import connected_components, with_components
from boxsift.operators.joins import lookup
from boxsift.operators.streaks import StreakFinder
from boxsift.schema import CELL_KEY
from boxsift.workspace import numbered

# Adjacency is symmetric, so four of a cell's eight neighbors are enough to find every pair.
FORWARD_NEIGHBORS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Rounding error can put a mean center slightly outside its own cell.
BORDER_TOLERANCE = 0.01


def merge_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Merge cells that share an edge or a corner into regions.

    `cells` has one row per cell, with `n_boxes`. Each region is identified by its smallest cell key,
    and includes its cell count, box count and bounds.
    """
    nodes = numbered(cells.select(*CELL_KEY, "n_boxes"), "node", CELL_KEY)
    offsets = array(
        *(
            struct(lit(dx).alias("dx"), lit(dy).alias("dy"))
            for dx, dy in FORWARD_NEIGHBORS
        )
    )
    neighbor_keys = {
        "source": col("source"),
        "gx": try_add("gx", "dx"),
        "gy": try_add("gy", "dy"),
    }
    probes = nodes.select(*CELL_KEY, col("node").alias("a"), inline(offsets))
    edges = lookup(
        probes, nodes.select(*CELL_KEY, col("node").alias("b")), neighbor_keys, "inner"
    )
    regions = (
        with_components(nodes, edges, "region")
        .groupBy("source", "region")
        .agg(
            F.min("gx").alias("gx"),
            min_by("gy", "node").alias("gy"),
            count("*").alias("n_cells"),
            F.sum("n_boxes").alias("n_boxes"),
            F.max("gx").alias("max_gx"),
            F.min("gy").alias("min_gy"),
            F.max("gy").alias("max_gy"),
        )
    )
    return regions.drop("region")


def find_border_objects(
    boxes: DataFrame, grid_size: int = 20, max_gap: int = 20, max_distance: float = 10
) -> DataFrame:
    """Return one row per object that lies on a cell border and is therefore split into several streaks.

    Two streaks are connected if they overlap in time and their mean centers are less than `max_distance`
    apart on each axis. Each object is a connected component, identified by its earliest streak.
    """
    finder = StreakFinder(max_gap, MEAN_CENTER)
    raw_streaks = finder.find(
        Grid(grid_size).place(boxes.filter(isnotnull("frame")))
    ).drop("streak_id", "recurrence_count")
    streaks = numbered(raw_streaks, "node", ("source", "start_frame", "gx", "gy"))

    def explode_nearby_cells(center_col: str) -> Column:
        radius = max_distance + BORDER_TOLERANCE
        bounds = (
            rint((col(center_col) + offset) / grid_size).cast("long")
            for offset in (-radius, radius)
        )
        return explode(sequence(*bounds))

    # If two streaks overlap in time, one starts during the other, so it is enough to look up
    # each streak's start frame in the nearby cells.
    probes = (
        streaks.select(
            *CELL_KEY, "start_frame", "avg_x", "avg_y", col("node").alias("a")
        )
        .withColumn("near_x", explode_nearby_cells("avg_x"))
        .withColumn("near_y", explode_nearby_cells("avg_y"))
        .filter((col("near_x") != col("gx")) | (col("near_y") != col("gy")))
    )
    index = finder.index(
        streaks, col("node").alias("b"), struct("avg_x", "avg_y").alias("other")
    )
    neighbor_keys = {
        "gx": col("near_x").try_cast("int"),
        "gy": col("near_y").try_cast("int"),
    }
    distance = greatest(
        *(F.abs(col(axis) - col("other")[axis]) for axis in ("avg_x", "avg_y"))
    )
    edges = index.attach(probes, neighbor_keys, "start_frame", "inner").filter(
        distance < max_distance
    )

    members = lookup(streaks, connected_components(edges), ["node"], "inner")
    first_cell = (min_by(axis, "node").alias(axis) for axis in ("gx", "gy"))
    objects = finder.pool(
        members, ("source", "component"), *first_cell, count("*").alias("n_streaks")
    )
    return objects.select(
        "source",
        "start_frame",
        "gx",
        "gy",
        "end_frame",
        "n_streaks",
        "n_boxes",
        "avg_x",
        "avg_y",
    )
