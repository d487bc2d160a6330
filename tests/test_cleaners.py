"""Boundary tests for each cleaner threshold."""

import math
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from boxsift.functions.geometry import Grid, Region
from boxsift.operators.cleaners import (
    DEFAULT_CLEANERS,
    CompositeCleaner,
    StaticCellCleaner,
    StationaryCleaner,
    mark_per_cleaner,
)
from boxsift.operators.literal import LITERAL_CLEANERS, LiteralCompositeCleaner
from boxsift.session import run_concurrently
from tests.support import Box, assert_same_rows, make_boxes, boxes_to_df, to_tuples

ROI_CORNERS = (
    (1000, 1000),
    (1640, 5000),
    (999, 1100),
    (1641, 1100),
    (1100, 999),
    (1100, -1),
    (-1, 1100),
)

# Expected removal counts: static cells, stationary, vanishing, composite, then the literal variants of the last three.
CASES = {
    "lasts 15": (make_boxes(range(16)), (0, 0, 0, 0, 0, 0, 0)),
    "lasts 16": (make_boxes(range(17)), (0, 0, 17, 0, 0, 17, 0)),
    "lasts 17": (make_boxes(range(18)), (18, 18, 18, 0, 18, 18, 0)),
    "gap 20": (make_boxes([0, 20]), (2, 2, 2, 0, 2, 2, 0)),
    "gap 21": (make_boxes([0, 21]), (0, 0, 0, 0, 0, 0, 0)),
    "gap 30": (make_boxes([0, 30]), (0, 0, 0, 0, 0, 0, 0)),
    "gap 31": (make_boxes([0, 31]), (0, 0, 0, 2, 0, 0, 0)),
    "later visitor": (make_boxes([*range(18), 500]), (19, 18, 18, 1, 18, 18, 0)),
    "returns after 24": (make_boxes([*range(17), 40]), (0, 0, 0, 0, 0, 0, 0)),
    "returns after 25": (make_boxes([*range(17), 41]), (0, 0, 17, 0, 0, 17, 0)),
    "tied frames": (make_boxes([0, 50, 50, 67]), (4, 3, 3, 1, 3, 3, 0)),
    "null frame": (make_boxes([*range(18), None]), (19, 19, 19, 0, 19, 19, 0)),
    "null width": (make_boxes(range(18), width=None), (0, 0, 0, 0, 18, 18, 0)),
    "null x above the image": ([Box(x=None, y=-1)], (1, 1, 0, 0, 1, 0, 0)),
    "wobbles": (
        make_boxes(range(0, 20, 2), x=1094) + make_boxes(range(1, 20, 2), x=1106),
        (20, 0, 20, 0, 0, 20, 0),
    ),
    "stretches": (
        make_boxes(range(0, 20, 2), height=26) + make_boxes(range(1, 20, 2), height=54),
        (0, 20, 20, 0, 20, 20, 0),
    ),
    "width spread 10": (
        make_boxes(range(9), width=30)
        + make_boxes([22])
        + make_boxes(range(38, 47), width=50),
        (0, 0, 19, 0, 0, 19, 0),
    ),
    "corner spread 3": (
        make_boxes([0], x=1097) + make_boxes([15]) + make_boxes([30], x=1103),
        (3, 0, 3, 0, 0, 3, 0),
    ),
    "two stones": (
        make_boxes(range(18)) + make_boxes(range(18), x=1300) + make_boxes([5], x=1500),
        (36, 36, 36, 1, 0, 74, 0),
    ),
    "lone speck": (make_boxes([5]), (0, 0, 0, 1, 0, 0, 0)),
    "lasts 2": (make_boxes(range(3)), (0, 0, 0, 3, 0, 0, 0)),
    "lasts 3": (make_boxes(range(4)), (0, 0, 0, 0, 0, 0, 0)),
    "witness at 99": (
        make_boxes([5]) + make_boxes([6], x=1199, y=1199),
        (0, 0, 0, 0, 0, 0, 0),
    ),
    "witness at 100": (
        make_boxes([5]) + make_boxes([6], x=1200),
        (0, 0, 0, 2, 0, 0, 0),
    ),
    "witness too late": (
        make_boxes([5]) + make_boxes([7], x=1150),
        (0, 0, 0, 2, 0, 0, 0),
    ),
    "witness in the same frame": (
        make_boxes([5]) + make_boxes([5], x=1150),
        (0, 0, 0, 0, 0, 0, 0),
    ),
    "lasts 900": (make_boxes(range(0, 901, 30)), (0, 0, 0, 0, 0, 0, 0)),
    "lasts 901": (make_boxes([*range(0, 901, 30), 901]), (0, 0, 0, 32, 0, 0, 32)),
    "five bursts": (
        make_boxes([*range(0, 201, 50), *range(3, 204, 50)]),
        (0, 0, 0, 0, 0, 0, 0),
    ),
    "six bursts": (
        make_boxes([*range(0, 251, 50), *range(3, 254, 50)]),
        (0, 0, 0, 12, 0, 0, 12),
    ),
    "extreme frames": (make_boxes([-(2**63), 2**63 - 1]), (0, 0, 0, 2, 0, 0, 0)),
    "region": (
        [Box(frame=100 * i, x=x, y=y) for i, (x, y) in enumerate(ROI_CORNERS)],
        (5, 3, 0, 7, 3, 0, 0),
    ),
}
CLEANERS = (*DEFAULT_CLEANERS, *LITERAL_CLEANERS)


def removed_side_by_side(boxes):
    counts = (
        mark_per_cleaner(boxes, CLEANERS)
        .groupBy("source")
        .sum(*(cleaner.name for cleaner in CLEANERS))
    )
    return {
        source: tuple(removed_counts) for source, *removed_counts in counts.collect()
    }


def removed_one_by_one(boxes):
    def count_removed(cleaner):
        verdicts = cleaner.assess(boxes)
        removal_weight = when(
            col("is_removed"), col(cleaner.weight) if cleaner.weight else 1
        ).otherwise(0)
        removed_counts = dict(
            to_tuples(verdicts.mark(boxes).groupBy("source").agg(F.sum(removal_weight)))
        )
        assert (
            dict(to_tuples(verdicts.counts.select("source", "removed")))
            == removed_counts
        )
        return removed_counts

    counts = run_concurrently(
        boxes.sparkSession, (partial(count_removed, cleaner) for cleaner in CLEANERS)
    )
    return {
        source: tuple(cleaner_counts[source] for cleaner_counts in counts)
        for source in CASES
    }


@pytest.fixture(scope="module", params=[removed_side_by_side, removed_one_by_one])
def removed(spark, request):
    boxes = boxes_to_df(
        spark,
        [
            box._replace(source=name)
            for name, (rows, _) in CASES.items()
            for box in rows
        ],
    )
    return request.param(boxes)


@pytest.mark.parametrize("case", CASES)
def test_removed_box_counts(removed, case):
    assert removed[case] == CASES[case][1]


def test_literal_composite_removes_short_streaks_with_small_max_distance(spark):
    jittered = [Box(frame=0, x=1094), Box(frame=1, x=1106)]
    cases = {
        "alone": jittered + make_boxes(range(5), x=500),
        "pool is rescued": jittered + make_boxes([50], x=500),
        "still": make_boxes([0, 1]),
    }
    boxes = boxes_to_df(
        spark,
        [box._replace(source=name) for name, rows in cases.items() for box in rows],
    )
    counts = LiteralCompositeCleaner(max_distance=5).assess(boxes).counts
    assert_same_rows(
        counts.select("source", "removed"),
        [("alone", 7), ("pool is rescued", 0), ("still", 0)],
    )


def test_grid_rounds_half_to_even(spark):
    boxes = boxes_to_df(
        spark,
        [Box(frame=i, x=x, width=0) for i, x in enumerate((10, 30, 50, 52, -10, -30))],
    )
    assert [row.gx for row in Grid().place(boxes).orderBy("frame").collect()] == [
        0,
        2,
        2,
        3,
        0,
        -2,
    ]


def test_corrupt_box_fails_only_its_recording(spark):
    boxes = [
        Box("nan"),
        Box("nan", y=math.nan),
        Box("inf", width=-math.inf),
        Box("far", x=1e12),
        Box("null", x=None),
    ]
    marked = StaticCellCleaner().apply(boxes_to_df(spark, boxes))
    assert to_tuples(marked.select("source", "is_removed")) == [("null", False)]


def test_applies_custom_thresholds_and_preserves_other_columns(spark):
    boxes = boxes_to_df(
        spark, make_boxes(range(6)) + make_boxes([100], x=50) + make_boxes([200])
    ).withColumn("gx", lit("mine"))
    marked = StationaryCleaner(duration_limit=4, region=Region(left=60)).apply(boxes)
    assert marked.columns == [*boxes.columns, "is_removed"]
    assert_same_rows(
        marked.filter("not is_removed").select("frame", "gx"), [(200, "mine")]
    )


@pytest.mark.parametrize("cleaner", CLEANERS, ids=lambda cleaner: cleaner.name)
def test_missing_column_error_includes_column_name(spark, cleaner):
    with pytest.raises(ValueError, match="width"):
        cleaner.apply(boxes_to_df(spark, [Box()]).drop("width"))


@pytest.mark.parametrize(
    "setting",
    [{"grid_size": 0}, {"max_gap": -1}, {"max_distance": 0}, {"frame_tolerance": -1}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        CompositeCleaner(**setting)
