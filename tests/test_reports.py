"""Test parameter sweeps and reports on datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from boxsift.learning.clusters import cluster_streaks
from boxsift.learning.thresholds import fit_stationary_limits
from boxsift.operators.cleaners import VanishingCleaner
from boxsift.reports import activity, clutter, removals, tuning
from tests.support import ARRIVAL_TIME, Box, assert_same_rows, make_boxes, boxes_to_df

NEXT_DAY = ARRIVAL_TIME + timedelta(days=1)
REVIEWS_SCHEMA = "review_id long, source string, frame long, box_index long, is_real boolean, reviewed_at timestamp"


@pytest.fixture
def recordings(spark):
    rows = [("a", 1, ARRIVAL_TIME, 10), ("b", 1, NEXT_DAY, 10), ("c", 1, NEXT_DAY, 0)]
    return spark.createDataFrame(
        rows, "source string, camera_id long, started_at timestamp, fps int"
    )


@pytest.fixture
def cameras(spark):
    schema = "camera_id long, site string, roi_top int, roi_left int, roi_right int, grid_size int, max_gap int"
    return spark.createDataFrame([(1, "orchard", 100, None, None, None, None)], schema)


def test_static_threshold_sweep(spark):
    fixed_width = make_boxes([0, 10], source="a")
    varying_width = [Box("b", 0, width=36), Box("b", 20), Box("b", 40, width=44)]
    result = tuning.static_threshold_sweep(
        boxes_to_df(spark, fixed_width + varying_width), (8, 16), (2, 5)
    )
    assert_same_rows(
        result, [(8, 2, 1, 2, 1), (8, 5, 2, 5, 2), (16, 2, 0, 0, 0), (16, 5, 1, 3, 1)]
    )


def test_grid_and_gap_sweep(spark):
    result = tuning.grid_and_gap_sweep(
        boxes_to_df(spark, make_boxes(range(0, 90, 15)) + make_boxes([5], x=1112)),
        (10, 40),
        (10, 20),
    )
    assert_same_rows(
        result,
        [
            (10, 10, 2, 7, 7, 0, 1),
            (10, 20, 2, 2, 1, 0, 0),
            (40, 10, 1, 5, 4, 0, 0),
            (40, 20, 1, 1, 0, 0, 0),
        ],
    )


def test_rescue_tolerance_sweep(spark):
    boxes = boxes_to_df(
        spark, [Box(frame=0), Box(frame=1, x=1160), Box(frame=3, x=1190)]
    )
    result = tuning.rescue_tolerance_sweep(boxes, (50, 100), (1, 2))
    assert_same_rows(
        result, [(50, 1, 3, 0), (50, 2, 3, 2), (100, 1, 3, 2), (100, 2, 3, 3)]
    )


def test_frame_gap_distribution(spark, recordings):
    gaps = tuning.frame_gap_distribution(
        boxes_to_df(spark, make_boxes([0, 1, 1, 2, 7, 500], source="a")), recordings
    )
    assert_same_rows(gaps, [(1, 1, 2, 0.5), (1, 5, 1, 0.75), (1, 61, 1, 1.0)])


def test_stationary_object_on_cell_boundary_is_sensitive_to_grid_shift(spark):
    boundary_boxes = [
        Box(frame=frame, x=1109 + frame % 2 * 2) for frame in (0, 15, 30, 45)
    ]
    boxes = boxes_to_df(spark, boundary_boxes + make_boxes([0, 20], x=503))
    assert_same_rows(tuning.grid_shift_sensitivity(boxes), [("clip", 6, 2, 6, 2)])


def test_removal_rollup(spark, recordings, cameras):
    boxes = boxes_to_df(
        spark,
        make_boxes([0, 2, 4, 99], source="a")
        + make_boxes([0], source="b")
        + make_boxes(range(5), source="unlisted"),
    )
    assert_same_rows(
        removals.removal_rollup(boxes, recordings, cameras),
        [
            ("day", "orchard", 1, ARRIVAL_TIME.date(), 1, 4, 1, 25),
            ("day", "orchard", 1, NEXT_DAY.date(), 1, 1, 1, 100),
            ("camera", "orchard", 1, None, 2, 5, 2, 40),
            ("site", "orchard", None, None, 2, 5, 2, 40),
            *(
                (level, None, None, None, 1, 5, 0, 0)
                for level in ("day", "camera", "site")
            ),
            ("all", None, None, None, 3, 10, 2, 20),
        ],
    )


def test_hourly_activity(spark, recordings):
    boxes = boxes_to_df(
        spark,
        make_boxes([0, 0, 35_999, 36_000, None], source="a")
        + make_boxes([0], source="c"),
    )
    expected = [
        (1, ARRIVAL_TIME, 3, 2, 1, 2),
        (1, ARRIVAL_TIME + timedelta(hours=1), 1, 1, 1, 1),
    ]
    assert_same_rows(activity.hourly_activity(boxes, recordings), expected)


def test_persistent_clutter(spark, recordings):
    stationary_boxes = (
        make_boxes([0, 20], source="a")
        + make_boxes([0, 20], source="b")
        + make_boxes([0, 1, 2], source="c")
    )
    boxes = boxes_to_df(
        spark, stationary_boxes + make_boxes([0, 20], source="a", x=500)
    )
    assert_same_rows(
        clutter.persistent_clutter(boxes, recordings), [(1, 56, 56, 3, 2, 3)]
    )


def test_entrance_traffic(spark, recordings, cameras):
    endpoints = [(3, 99, 100), (9, 0, 500), (9, 500, 0), (9, 200, 300), (2, 0, 500)]
    schema = "source string, start_frame long, start_x long, end_x long, end_frame long, start_y long, end_y long"
    tracks = spark.createDataFrame(
        [("a", 0, 10, 10, *track) for track in endpoints], schema
    )
    assert_same_rows(
        activity.entrance_traffic(tracks, recordings, cameras), [("a", 2, 1, 1, 0)]
    )


def test_fitted_limits_separate_short_stationary_streak_from_slowly_moving_bee(
    spark, recordings
):
    boxes = boxes_to_df(
        spark,
        make_boxes([0, 10], source="a") + [Box("a", 100, x=500), Box("a", 120, x=503)],
    )
    reviews = spark.createDataFrame(
        [(1, "a", 0, 0, False, ARRIVAL_TIME), (2, "a", 100, 0, True, ARRIVAL_TIME)],
        REVIEWS_SCHEMA,
    )
    assert_same_rows(
        fit_stationary_limits(boxes, reviews, recordings), [(1, 8, 1, 2, 2, 0, 2)]
    )


def test_no_cluster_is_empty_when_most_streaks_are_identical(spark, tmp_path):
    displacements = [0] * 30 + [1e-6, 1e-4, 1e-2, 4]
    boxes = [
        Box(f"clip {n}", 20 * step, x=1100 + dx * step)
        for n, dx in enumerate(displacements)
        for step in (0, 1)
    ]
    assert {
        row.cluster_id
        for row in cluster_streaks(boxes_to_df(spark, boxes), str(tmp_path)).collect()
    } == {0, 1, 2, 3}
