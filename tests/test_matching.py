"""Tests for non-maximum suppression (NMS) and flight tracking."""

from collections import Counter, defaultdict
from functools import partial
from random import Random

import pytest

from boxsift.operators.flights import FlightTracker, fill_missed_frames
from boxsift.operators.suppression import apply_nms
from boxsift.session import run_concurrently
from tests import brute_force
from tests.awkward_data import make_edge_case_boxes
from tests.support import Box, assert_same_rows, make_boxes, boxes_to_df


def shingles(n_boxes: int) -> list[Box]:
    """Return a chain of overlapping boxes in which each NMS decision depends on the previous one."""
    return [
        Box("shingles", x=10.0 * i, confidence=1 - i / 1000) for i in range(n_boxes)
    ]


def test_nms_matches_greedy_reference(spark):
    boxes_at_threshold = [Box("half", width=40), Box("half", width=20)]
    boxes = make_edge_case_boxes() + shingles(200) + boxes_at_threshold
    assert_same_rows(
        apply_nms(boxes_to_df(spark, boxes)),
        brute_force.suppress_duplicate_boxes(boxes),
    )


@pytest.mark.parametrize("max_overlap", [0, 0.2, 0.5, 0.8])
def test_nms_handles_dense_frame_with_mixed_box_sizes(spark, max_overlap):
    rng = Random(0)
    sizes = (2 ** rng.uniform(2, 7) for _ in range(300))
    rects = sorted(
        (rng.gauss(0, 30), rng.gauss(0, 30), size, size * rng.uniform(0.7, 1.4))
        for size in sizes
    )
    retained = []
    for rect in rects:
        retained += [rect] * all(
            brute_force.compute_iou(rect, other) <= max_overlap for other in retained
        )
    result = apply_nms(
        boxes_to_df(spark, [Box("clip", 0, 0, *rect) for rect in rects]), max_overlap
    )
    assert_same_rows(
        result.select("x", "is_suppressed"),
        [(rect[0], rect not in retained) for rect in rects],
    )


def test_nms_job_count_is_bounded_for_non_overlapping_boxes(spark):
    def count_nms_jobs(n_boxes: int) -> int:
        boxes = boxes_to_df(
            spark,
            [Box(x=50.0 * (i % 150), y=50.0 * (i // 150)) for i in range(n_boxes)],
        )
        spark.sparkContext.setJobGroup(f"{n_boxes} boxes", "suppression")
        assert apply_nms(boxes).filter("not is_suppressed").count() == n_boxes
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_boxes} boxes")
        )

    n_jobs_small, n_jobs_large = run_concurrently(
        spark, [partial(count_nms_jobs, 900), partial(count_nms_jobs, 20_000)]
    )
    assert n_jobs_large <= n_jobs_small + 3


def generate_flights(rng: Random) -> list[Box]:
    """Generate linear flights with jitter, missed frames and duplicate detections.

    `box_index` holds the ground-truth bee ID, which the tracker does not read.
    """
    boxes = []
    for bee_id in range(60):
        start = rng.randrange(400)
        x = rng.uniform(400, 1200)
        y = rng.uniform(300, 900)
        dx = rng.uniform(-35, 35)
        dy = rng.uniform(-35, 35)
        for step in range(25):
            box = Box(
                "swarm",
                start + step,
                bee_id,
                x + dx * step + rng.gauss(0, 1),
                y + dy * step + rng.gauss(0, 1),
            )
            if step < 2 or rng.random() > 0.12:
                boxes += [box, box._replace(x=box.x + 3, confidence=0.3)][
                    : 1 + (rng.random() < 0.1)
                ]
    return boxes


@pytest.fixture(scope="module")
def flights(spark):
    crossing_boxes = [
        Box("crossing", step, bee_id, x + speed * step, y)
        for bee_id, x, y, speed in ((0, 0, 0, 60), (1, 310, 30, -60))
        for step in range(7)
    ]
    edge_cases = make_boxes(range(0, 40), source="stone") + make_boxes(
        [1, 2], source="speck"
    )
    edge_cases += [Box("odd", frame=None), Box("odd", width=0)]
    # Detected only every third frame, and too fast to match without the previous link's velocity.
    edge_cases += [
        Box("glimpsed", frame, x=30 * frame, y=40 * frame)
        for frame in (0, 1, 4, 7, 10, 13, 16)
    ]
    boxes = (
        generate_flights(Random(0))
        + crossing_boxes
        + [box for box in edge_cases if box.frame != 20]
    )
    rows = FlightTracker().apply(boxes_to_df(spark, boxes)).collect()
    assert len(rows) == len(boxes)
    return rows


def test_most_bees_map_one_to_one_to_flights(flights):
    counts_by_bee = defaultdict(Counter)
    for row in flights:
        if row.source == "swarm":
            counts_by_bee[row.box_index][row.flight_id] += 1
    flight_sizes = sum(counts_by_bee.values(), Counter())
    exact_matches = [
        len(counts) == 1
        and all(flight_sizes[flight] == n for flight, n in counts.items())
        for counts in counts_by_bee.values()
    ]
    assert sum(exact_matches) >= 0.9 * len(counts_by_bee)
    assert any(row.is_double for row in flights)


def test_crossing_bees_do_not_switch_flight_ids(flights):
    pairs = {
        (row.box_index, row.flight_id) for row in flights if row.source == "crossing"
    }
    assert len(pairs) == len({flight for _, flight in pairs}) == 2


def test_boxes_are_classified_per_flight(flights):
    decisions = {
        (row.source, row.flight_duration, row.verdict)
        for row in flights
        if row.source != "swarm"
    }
    assert decisions == {
        ("crossing", 6, "kept"),
        ("glimpsed", 16, "kept"),
        ("stone", 39, "stationary"),
        ("speck", 1, "noise"),
        ("odd", None, "kept"),
    }


def test_missed_frames_of_kept_flights_are_interpolated(spark, flights):
    rows = [row for row in flights if row.source in ("glimpsed", "stone", "odd")]
    interpolated = fill_missed_frames(spark.createDataFrame(rows + rows)).drop(
        "flight_id"
    )
    expected = [
        ("glimpsed", n, 30 * n, 40 * n, 40, 40, n > 0 and n % 3 != 1, 50 if n else None)
        for n in range(17)
    ]
    assert_same_rows(interpolated, expected)
