"""Tests for per-episode tracking, which should match join-based tracking in a fixed number of steps."""

from random import Random

import pytest
from boxsift.operators.flights import FlightTracker, fill_missed_frames
from boxsift.session import run_concurrently
from tests.support import Box, make_boxes, boxes_to_df


def generate_swarm() -> list[Box]:
    """Generate boxes on a coarse grid so distances and overlaps often tie, plus some that belong to no track."""
    rng = Random(0)
    return [
        Box(
            source,
            start + rng.randrange(14),
            0,
            *(12.0 * rng.randrange(14) for _ in "xy"),
            confidence=score
        )
        for source in ("one", "other")
        for start in (-7, 4089, 2**63 - 14)
        for score in (None, 0.4, 0.8, float("nan")) * 12
    ] + [
        Box("one", None),
        Box("one", x=None),
        Box("one", width=0.0),
        Box("one", -(2**63)),
    ]


def make_chained_bridge_flight(n_bridges: int) -> list[Box]:
    """Create a flight where each frame gap can only be bridged after the previous one."""
    return [
        Box(frame=frame, x=30 * frame, y=40 * frame)
        for frame in (0, *range(1, 3 * n_bridges + 2, 3))
    ]


def test_filling_chained_gaps_runs_bounded_number_of_spark_jobs(spark):
    def fill_and_count_jobs() -> tuple[int, int]:
        spark.sparkContext.setJobGroup("filling", "filling")
        n_rows = fill_missed_frames(
            FlightTracker().apply(boxes_to_df(spark, make_chained_bridge_flight(12)))
        ).count()
        return n_rows, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup("filling")
        )

    [(n_rows, n_jobs)] = run_concurrently(spark, [fill_and_count_jobs])
    assert n_rows == 38 and n_jobs < 30
