"""Non-maximum suppression (NMS) of duplicate detections of the same object within a frame."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxsift.functions.geometry import has_area, with_edges
from boxsift.functions.numeric import finite_or_null
from boxsift.operators.graphs import connected_components
from boxsift.operators.joins import lookup, salted_join, union_all
from boxsift.operators.nearest import Overlap, area, intersection, overlap
from boxsift.schema import FRAME_KEY, GEOMETRY_COLUMNS
from boxsift.workspace import materialize

BOX_KEYS = (*FRAME_KEY, *GEOMETRY_COLUMNS)
TILE_KEYS = (*FRAME_KEY, "level", "tile_x", "tile_y")

DENSE_FRAME_THRESHOLD = 64
# The largest rank limit for which Spark also applies the window group limit before the shuffle.
BOXES_PER_PASS = 1000
STEPS_PER_TILE = 4
MARGIN = 1.001


def deduplicate_boxes(df: DataFrame) -> DataFrame:
    """Deduplicate boxes with a positive area by frame and geometry, keeping the highest finite confidence."""
    score = (
        finite_or_null("confidence")
        if "confidence" in df.columns
        else lit(None).cast("double")
    )
    return (
        df.filter(isnotnull("frame") & has_area())
        .groupBy(*BOX_KEYS)
        .agg(F.max(score).alias("confidence"))
    )


def apply_nms(df: DataFrame, max_overlap: float = 0.5) -> DataFrame:
    """Apply greedy non-maximum suppression and return the distinct boxes with `is_suppressed`.

    Boxes are ranked by descending confidence, then by geometry. A box is suppressed if it overlaps a
    higher-ranked, unsuppressed box in the same frame by more than `max_overlap`.

    Sparse frames are resolved in a single pass. Dense frames are split into independent groups, where
    an isolated box forms its own group. Each pass resolves the top `BOXES_PER_PASS` boxes of every
    group. In larger groups, the retained boxes then suppress the lower-ranked boxes they overlap, and
    the remaining boxes are regrouped for the next pass.
    """
    boxes = with_edges(deduplicate_boxes(df))
    by_frame = materialize(
        _suppress_top_boxes(boxes, FRAME_KEY, DENSE_FRAME_THRESHOLD, max_overlap)
    )
    results, dense_frames = [by_frame.filter("not is_full")], by_frame.filter(
        "is_full"
    ).select(*FRAME_KEY)
    if not dense_frames.isEmpty():
        results += _suppress_dense_frames(
            materialize(lookup(boxes, dense_frames.distinct(), FRAME_KEY, "left_semi")),
            max_overlap,
        )
    return union_all(
        result.select(*BOX_KEYS, "confidence", "is_suppressed") for result in results
    )


def _suppress_dense_frames(pending: DataFrame, max_overlap: float) -> list[DataFrame]:
    # Two boxes that exceed the overlap threshold differ in size by less than this factor.
    size_ratio = MARGIN / min(max_overlap, 0.5) if max_overlap > 0 else math.inf
    pending = pending.withColumn(
        "level", floor(log(size_ratio, greatest("width", "height")))
    )
    edges, results = struct(*Overlap.axes), []
    while True:
        grouped = _with_groups(pending, size_ratio, max_overlap)
        top_boxes = materialize(
            _suppress_top_boxes(
                grouped, (*FRAME_KEY, "group"), BOXES_PER_PASS, max_overlap
            )
        )
        results.append(top_boxes)
        if top_boxes.filter("is_full").isEmpty():
            return results
        remaining = lookup(pending, top_boxes.select(*BOX_KEYS), BOX_KEYS, "left_anti")
        retained = lookup(
            pending,
            top_boxes.filter("is_full and not is_suppressed").select(*BOX_KEYS),
            BOX_KEYS,
            "left_semi",
        )
        retained_by_tile = _explode_to_tiles(retained, size_ratio).select(
            *TILE_KEYS, edges.alias("survivor")
        )
        is_duplicate = overlap(col("survivor"), edges) > max_overlap
        duplicates = salted_join(
            _explode_to_tiles(remaining, size_ratio),
            retained_by_tile,
            TILE_KEYS,
            "left_semi",
            is_duplicate,
        )
        suppressed = materialize(duplicates.select(*BOX_KEYS, "confidence").distinct())
        results.append(suppressed.withColumn("is_suppressed", lit(True)))
        pending = materialize(
            lookup(remaining, suppressed.select(*BOX_KEYS), BOX_KEYS, "left_anti")
        )


def _tile_side(size_ratio: float) -> Column:
    return MARGIN * F.pow(lit(size_ratio), col("level") + 1)


def _explode_to_tiles(boxes: DataFrame, size_ratio: float) -> DataFrame:
    """Explode each box to the tiles it touches at its size `level` and the next, at most four per level."""
    tiled = boxes.withColumn("level", explode(array("level", col("level") + 1)))
    for axis in "xy":
        tile_bounds = (
            floor(col(f"{axis}{end}") / _tile_side(size_ratio)) for end in "01"
        )
        tiled = tiled.withColumn(
            f"tile_{axis}", explode(array_distinct(array(*tile_bounds)))
        )
    return tiled


def _with_groups(boxes: DataFrame, size_ratio: float, max_overlap: float) -> DataFrame:
    """Add a `group` column such that boxes in different groups never overlap by more than `max_overlap`.

    Boxes are bucketed by their quantized edges, and only the buckets' bounding boxes are compared. The
    number of buckets per tile is bounded, regardless of how many boxes the tile contains.
    """
    quantized_edges = (
        floor(col(edge) / _tile_side(size_ratio) * STEPS_PER_TILE)
        for edge in Overlap.axes
    )
    bucketed = boxes.withColumn("node", xxhash64(*FRAME_KEY, "level", *quantized_edges))
    bounds = struct(
        *(
            (F.min if edge.endswith("0") else F.max)(edge).alias(edge)
            for edge in Overlap.axes
        )
    )
    bucket_stats = struct(
        "node", bounds.alias("hull"), F.min(area(struct(*Overlap.axes))).alias("area")
    )
    buckets = materialize(
        _explode_to_tiles(bucketed, size_ratio)
        .groupBy(*TILE_KEYS, "node")
        .agg(bucket_stats.alias("one"))
        .drop("node")
    )
    left, right = col("one"), col("other")
    max_intersection = MARGIN * intersection(left.hull, right.hull)
    may_overlap = (left.node < right.node) & (
        max_intersection > max_overlap * (left.area + right.area - max_intersection)
    )
    pairs = salted_join(
        buckets, buckets.withColumnRenamed("one", "other"), TILE_KEYS, where=may_overlap
    )
    components = connected_components(
        pairs.select(left.node.alias("a"), right.node.alias("b")).distinct()
    )
    return lookup(bucketed, components, ["node"]).withColumn(
        "group", coalesce("component", "node")
    )


def _suppress_top_boxes(
    boxes: DataFrame, group_keys: Sequence[str], top_n: int, max_overlap: float
) -> DataFrame:
    """Apply NMS to the `top_n` highest-ranked boxes per group. `is_full` flags groups that may have more."""
    rank = coalesce(-col("confidence"), lit(float("inf")))
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("rank", *GEOMETRY_COLUMNS)
    )
    groups = (
        boxes.withColumn("rank", rank)
        .withColumn("place", row_number)
        .filter(col("place") <= top_n)
        .groupBy(*group_keys)
        .agg(
            sort_array(
                collect_list(
                    struct("place", *GEOMETRY_COLUMNS, "confidence", *Overlap.axes)
                )
            ).alias("boxes")
        )
    )

    def append_if_unsuppressed(retained: Column, box: Column) -> Column:
        is_duplicate = exists(
            retained, lambda retained_box: overlap(retained_box, box) > max_overlap
        )
        return when(is_duplicate, retained).otherwise(concat(retained, array(box)))

    return (
        groups.withColumn(
            "kept",
            aggregate("boxes", F.slice("boxes", 1, 0), append_if_unsuppressed)["place"],
        )
        .select(
            *FRAME_KEY,
            "kept",
            (size("boxes") == top_n).alias("is_full"),
            inline("boxes"),
        )
        .withColumn("is_suppressed", ~array_contains("kept", col("place")))
        .drop("kept", "place")
    )
