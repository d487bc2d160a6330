"""Evaluate models on held-out data or against known expected results."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from boxsift.learning import clusters, false_detections
from boxsift.learning.zones import fit_activity_zones
from boxsift.queries import models, streaks_sql
from boxsift.queries.common_sql import (
    BOX_COLUMNS_SQL,
    IS_FINITE,
    KEPT_BY_STATIONARY,
    LABELS,
    with_camera,
)
from boxsift.schema import STREAK_KEY
from boxsift.sources.tables import Tables
from tests.support import (
    Box,
    assert_same_rows,
    make_boxes,
    boxes_to_df,
    to_tuples,
    run_sql,
)

CUTOFF = false_detections.TRAINING_CUTOFF


def test_false_detection_model_generalizes_to_held_out_boxes(
    spark, tmp_path, larger_sample_dir
):
    tables = Tables(spark, str(larger_sample_dir))
    scores = false_detections.fit_false_detection_model(
        tables.detections, tables.box_reviews, str(tmp_path)
    ).toArrow()
    held_out_sql = f"""FROM {LABELS}
        ANTI JOIN (FROM box_reviews WHERE reviewed_at < '{CUTOFF}') USING (source, frame, box_index)"""
    held_out = scores.to_pandas().merge(
        run_sql(held_out_sql, larger_sample_dir).to_pandas()
    )
    is_false = ~held_out.is_real
    auc = (
        held_out.p_false.rank()[is_false].mean() - (is_false.sum() + 1) / 2
    ) / held_out.is_real.sum()
    assert len(held_out) >= 200 and auc >= 0.87
    assert held_out.p_false.mean() == pytest.approx(is_false.mean(), abs=0.1)

    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (metrics.n_held_out, metrics.area_under_roc) == (
        len(held_out),
        pytest.approx(auc, abs=0.01),
    )


def test_saved_model_reproduces_scores_without_post_cutoff_reviews(
    spark, tmp_path, awkward_dir
):
    tables = Tables(spark, str(awkward_dir))
    scores = false_detections.fit_false_detection_model(
        tables.detections, tables.box_reviews, str(tmp_path / "all")
    ).toArrow()
    scorable = run_sql(
        f"SELECT {BOX_COLUMNS_SQL} FROM detections WHERE frame IS NOT NULL AND {IS_FINITE}",
        awkward_dir,
    )
    assert_same_rows(scores.drop_columns("p_false"), scorable)
    assert all(0 <= probability <= 1 for probability in scores["p_false"].to_pylist())

    training_reviews = tables.box_reviews.where(col("reviewed_at") < CUTOFF)
    false_detections.fit_false_detection_model(
        tables.detections.repartition(5), training_reviews, str(tmp_path / "early")
    )
    assert_same_rows(
        false_detections.score_boxes(tables.detections, str(tmp_path / "early")), scores
    )


def test_single_class_training_data_scores_every_box_one_half(spark, tmp_path):
    reviews = spark.createDataFrame(
        [
            (1, "clip", 0, 0, True, CUTOFF - timedelta(minutes=1)),
            (2, "clip", 1, 0, False, CUTOFF),
        ],
        "review_id long, source string, frame long, box_index long, is_real boolean, reviewed_at timestamp",
    )
    scores = false_detections.fit_false_detection_model(
        boxes_to_df(spark, make_boxes(range(3))), reviews, str(tmp_path)
    )
    assert to_tuples(scores.select("p_false")) == [(0.5,)] * 3


def test_clustering_converges_to_compact_clusters(spark, tmp_path, larger_sample_dir):
    assignments = (
        clusters.cluster_streaks(
            Tables(spark, str(larger_sample_dir)).detections, str(tmp_path)
        )
        .toArrow()
        .to_pandas()
    )
    long_streaks = run_sql(
        f"{streaks_sql.STREAK_SPREAD} WHERE duration > 16", larger_sample_dir
    ).to_pandas()
    streaks = long_streaks.merge(assignments, on=list(STREAK_KEY))
    assert len(streaks) == len(long_streaks) == len(assignments)
    log_features = np.log1p(streaks[list(clusters.FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(streaks.cluster_id).mean().to_numpy()
    squared_distances = np.square(points.to_numpy()[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == streaks.cluster_id).mean() >= 0.97
    assert (
        squared_distances[streaks.index, streaks.cluster_id].sum()
        <= 0.42 * np.square(points.to_numpy()).sum()
    )
    sizes = streaks.cluster_id.value_counts()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clusters")),
        [(k, sizes[k], *centroids[k]) for k in range(4)],
    )


@pytest.mark.parametrize("durations", [[], [17], [17] * 30 + [18, 500, 501]])
def test_cluster_count_is_limited_by_distinct_streaks(spark, tmp_path, durations):
    boxes = [Box()] + [
        box
        for i, n in enumerate(durations)
        for box in make_boxes([*range(0, n, 10), n], source=str(i))
    ]
    assignments = to_tuples(
        clusters.cluster_streaks(boxes_to_df(spark, boxes), str(tmp_path)).select(
            "cluster_id"
        )
    )
    assert (len(assignments), len(set(assignments))) == (
        len(durations),
        len(set(durations)),
    )


def log_density(
    centers: np.ndarray, weights: np.ndarray, means: np.ndarray, stds: np.ndarray
) -> np.ndarray:
    per_zone = -0.5 * np.square((centers[:, None] - means) / stds) - np.log(
        stds * np.sqrt(2 * np.pi)
    )
    return np.logaddexp.reduce(per_zone.sum(axis=2) + np.log(weights), axis=1)


def test_zones_fit_sample_better_than_single_gaussian(spark, larger_sample_dir):
    zones = (
        models.learn_activity_zones(spark, str(larger_sample_dir))
        .toArrow()
        .to_pandas()
        .sort_values("zone_no")
    )
    statement = f"""SELECT camera_id, list([center_x, center_y]) FROM {with_camera(KEPT_BY_STATIONARY)}
        WHERE camera_id IS NOT NULL AND {IS_FINITE} GROUP BY ALL HAVING count(*) >= 200"""
    centers_by_camera = {
        camera: np.array(centers)
        for camera, centers in to_tuples(run_sql(statement, larger_sample_dir))
    }
    assert set(zones.camera_id) == set(centers_by_camera)
    gains = []
    for camera, fit in zones.groupby("camera_id"):
        centers, stds = centers_by_camera[camera], fit[["std_x", "std_y"]].to_numpy()
        assert list(fit.zone_no) == [1, 2, 3] and fit.weight.is_monotonic_decreasing
        assert fit.weight.sum() == pytest.approx(1) and stds.min() >= 10
        mixture = log_density(
            centers, fit.weight.to_numpy(), fit[["mean_x", "mean_y"]].to_numpy(), stds
        )
        gains.append(
            mixture
            - log_density(
                centers, np.ones(1), centers.mean(axis=0), centers.std(axis=0).clip(10)
            )
        )
    assert (
        min(gain.mean() for gain in gains) >= 0 and np.concatenate(gains).mean() >= 0.55
    )


def test_zones_recover_known_centers_and_handle_zero_variance(spark):
    rng = np.random.default_rng(0)
    counts_by_center = {(1300, 1000): 600, (300, 300): 300, (900, 200): 100}
    boxes = [
        Box("spots", x=x, y=y, width=0, height=0)
        for center, n in counts_by_center.items()
        for x, y in rng.normal(center, 30, (n, 2))
    ]
    boxes += [Box("point")] * 200 + [Box("few")] * 199 + [Box("few", x=None)]
    recordings = spark.createDataFrame(
        [("spots", 1), ("point", 2), ("few", 3)], "source string, camera_id long"
    )
    zones = sorted(to_tuples(fit_activity_zones(boxes_to_df(spark, boxes), recordings)))
    assert [zone[2:5] for zone in zones[:3]] == [
        pytest.approx((n / 1000, *center), rel=0.03)
        for center, n in counts_by_center.items()
    ]
    assert [zone[3:] for zone in zones[3:]] == [pytest.approx((1120, 1120, 10, 10))] * 3
