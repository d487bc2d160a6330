"""Compare streak detection and iterative cleaning with brute-force reference implementations."""

from random import Random
from statistics import stdev

import pytest

from boxsift.functions.geometry import Grid
from boxsift.functions.measures import MEAN_CENTER, WIDTH_STDDEV
from boxsift.operators import streaks
from boxsift.operators.refinements import mark_until_stable
from boxsift.reports.streak_tables import assign_streaks
from boxsift.schema import STREAK_KEY
from tests import brute_force
from tests.awkward_data import POPULATED_SOURCES, make_edge_case_boxes
from tests.support import Box, assert_same_rows, make_boxes, boxes_to_df


def generate_intermittent_boxes() -> list[Box]:
    rng = Random(1)
    boxes = []
    for x in range(0, 400, 40):
        frame = -300
        for _ in range(120):
            frame += rng.choices(
                (0, 1, 19, 20, 21, 22, 500), (4, 4, 4, 4, x / 100, x / 100, x / 1000)
            )[0]
            boxes.append(
                Box(
                    frame=frame if rng.random() < 0.99 else None,
                    x=x,
                    width=rng.uniform(30, 50),
                )
            )
    return boxes + make_boxes([3, 30, None], source="brief")


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_SLOTS_PER_WINDOW": 5, "SLOTS_PER_BLOCK": 9},
        {"MAX_SLOTS_PER_WINDOW": 0, "MAX_LONG_RECORDINGS": 1, "SLOTS_PER_BLOCK": 1},
    ],
    ids=["whole cells", "long recording in blocks", "all in blocks"],
)
def test_streaks_are_independent_of_block_partitioning(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(streaks, name, value)
    boxes = generate_intermittent_boxes()
    result = streaks.StreakFinder(20, (*MEAN_CENTER, WIDTH_STDDEV)).find(
        Grid().place(boxes_to_df(spark, boxes).repartition(4))
    )
    columns = "start_frame end_frame next_streak_start recurrence_count n_boxes avg_x avg_y w_std".split()
    expected = [
        (
            *streak.cell,
            streak.number,
            streak.start,
            streak.end,
            streak.next_start,
            len(streak.of_cell),
            len(streak.boxes),
        )
        + (
            *streak.mean,
            stdev(box.width for box in streak.boxes) if len(streak.boxes) > 1 else 0.0,
        )
        for streak in brute_force.streaks(boxes, 20)
    ]
    assert_same_rows(result.select(*STREAK_KEY, *columns), expected)


def test_mark_until_stable_matches_repeated_cleaning(spark):
    cascading_boxes = make_boxes(
        [start + offset for start in range(0, 40 * 60, 40) for offset in (0, 16)]
        + [None],
        source="dominoes",
    )
    boxes = cascading_boxes + [
        box for box in make_edge_case_boxes() if box.source in POPULATED_SOURCES
    ]
    expected = brute_force.remove_vanishing_until_stable(boxes)
    assert max(iteration or 0 for _, iteration in expected) == 60
    assert_same_rows(
        mark_until_stable(boxes_to_df(spark, boxes)),
        [(*box, iteration) for box, iteration in expected],
    )
