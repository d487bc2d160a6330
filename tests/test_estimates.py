"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from boxsift.queries import profiles
from boxsift.queries.common_sql import BOXES_WITH_CELL, with_camera
from boxsift.reports.sketches import stratified_sample
from tests.support import assert_same_rows, to_tuples, run_sql


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return str(request.getfixturevalue(request.param))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"""SELECT camera_id, name, list(v ORDER BY v) FROM (FROM {with_camera("detections")})
        UNPIVOT (v FOR name IN (x, y, width, height)) WHERE isfinite(v) GROUP BY ALL"""
    exact = {
        (camera, name): values
        for camera, name, values in to_tuples(run_sql(statement, data_dir))
    }
    estimates = to_tuples(profiles.approx_geometry_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(exact)
    for camera, name, percentile, n, estimate in estimates:
        values = exact[camera, name]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert n == len(values) and min_rank <= max_rank
        assert (
            min_rank - (n / 1000 + 1)
            <= n * percentile / 100
            <= max_rank + (n / 1000 + 1)
        )


def test_approx_occupancy_is_close_to_exact_counts(spark, data_dir):
    statement = f"""SELECT camera_id, make_timestamp(epoch_us(received_at))::date AS day, count(*),
        count(DISTINCT (source, gx, gy)), count(DISTINCT (source, frame)) FILTER (frame IS NOT NULL)
        FROM {with_camera(BOXES_WITH_CELL)} GROUP BY camera_id, ROLLUP (day)"""
    exact = {row[:2]: row[2:] for row in to_tuples(run_sql(statement, data_dir))}
    estimated = {
        row[:2]: row[2:]
        for row in to_tuples(profiles.approx_occupancy(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (n_boxes, *counts) in exact.items():
        assert estimated[key] == (
            n_boxes,
            *(pytest.approx(count, rel=0.05, abs=3) for count in counts),
        )


def test_stratified_sample_is_unbiased_for_duplicates_and_ignores_row_order(spark):
    df = spark.range(30_000).select(
        (col("id") % 10).alias("stratum"), least("id", lit(20_000)).alias("value")
    )
    sample = to_tuples(stratified_sample(df, ["stratum"]))
    assert_same_rows(
        stratified_sample(df.orderBy(F.hash("value")).repartition(5), ["stratum"]),
        sample,
    )
    bucket_counts = Counter(value // 10_000 for _, value, _ in sample)
    assert bucket_counts == {
        bucket: pytest.approx(2000 / 3, rel=0.12) for bucket in range(3)
    }
