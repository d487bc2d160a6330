"""Tune the stationary cleaner's thresholds on each camera's reviewed boxes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, min_by, struct

from boxsift.operators.catalogue import with_known_camera
from boxsift.operators.cleaners import StationaryCleaner
from boxsift.operators.labels import join_labels


def fit_stationary_limits(
    boxes: DataFrame,
    reviews: DataFrame,
    recordings: DataFrame,
    duration_limits: Sequence[int] = (4, 8, 16, 32),
    position_limits: Sequence[int] = (1, 2, 3, 4, 6),
    width_limits: Sequence[int] = (2, 5, 10, 20),
    cleaner: StationaryCleaner = StationaryCleaner(),
) -> DataFrame:
    """Grid search for the limits with the fewest misclassifications per camera, with `cleaner` as the baseline.

    The region of interest is ignored. Ties are broken in favor of the most conservative setting: the
    highest duration limit, then the lowest position limit, then the lowest width limit.
    """
    most_aggressive = replace(
        cleaner,
        duration_limit=min(duration_limits),
        position_limit=max(position_limits),
        width_limit=max(width_limits),
    )
    candidates = cleaner.streaks(boxes).filter(most_aggressive.is_stationary())
    index = cleaner.finder.index(
        candidates, "duration", *(measure.name for measure in cleaner.measures)
    )
    trials = index.attach(
        with_known_camera(join_labels(cleaner.usable(boxes), reviews), recordings),
        cleaner.grid.cell(),
    )

    param_grid = {
        "duration_limit": duration_limits,
        "position_limit": position_limits,
        "width_limit": width_limits,
    }
    for name, values in param_grid.items():
        trials = trials.withColumn(name, explode(lit(list(values))))
    trial_cleaner = replace(cleaner, **{name: col(name) for name in param_grid})
    scores = trials.groupBy("camera_id", *param_grid).agg(
        count("*").alias("n_labelled"),
        count_if(trial_cleaner.is_stationary() == col("is_real")).alias("n_errors"),
        count_if(cleaner.is_stationary() == col("is_real")).alias("default_errors"),
    )
    sort_key = struct(
        "n_errors", -col("duration_limit"), "position_limit", "width_limit"
    )
    best = min_by(struct(*scores.drop("camera_id").columns), sort_key)
    return (
        scores.groupBy("camera_id")
        .agg(best.alias("best"))
        .select("camera_id", "best.*")
    )
