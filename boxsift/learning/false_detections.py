"""A false-detection classifier trained on reviews, as an alternative to hand-tuned rules."""

import logging
import math
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from boxsift.functions.geometry import Grid, center_x, center_y, has_finite_geometry
from boxsift.functions.measures import ALL_STDDEVS
from boxsift.functions.numeric import frames_between, is_finite
from boxsift.operators.joins import lookup
from boxsift.operators.labels import REVIEW_JOIN_KEYS, join_labels
from boxsift.operators.shards import SHARD, compute_recording_stats
from boxsift.operators.streaks import StreakFinder
from boxsift.schema import BOX_COLUMNS
from boxsift.workspace import materialize

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2026, 1, 12, tzinfo=UTC)
EXAMPLES_PER_TASK = 100_000
GRID = Grid(20)
STREAK_FINDER = StreakFinder(20, ALL_STDDEVS)
STREAK_FEATURES = (
    "duration",
    "n_boxes",
    "fill",
    "isolation",
    "recurrence_count",
    "x_std",
    "y_std",
    "w_std",
    "h_std",
)

# Sentinel for missing features. Trees can split on it because real values are rarely negative.
MISSING_VALUE = -1.0


def fit_false_detection_model(
    boxes: DataFrame,
    reviews: DataFrame,
    model_folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a random forest on the reviews before `cutoff`, and score the boxes as `score_boxes` does.

    Writes the fitted "model" and its "quality" metrics to `model_folder`. The metrics are computed
    on held-out boxes that were first reviewed at or after the cutoff.
    """
    reviewed_keys = materialize(
        reviews.select(*REVIEW_JOIN_KEYS, lit(True).alias("is_reviewed")).distinct()
    )
    frames = (col("frame"), col("frame"))
    enriched = materialize(
        lookup(
            _with_streak_features(boxes), reviewed_keys, REVIEW_JOIN_KEYS, frames=frames
        ).drop(SHARD)
    )
    reviewed = enriched.filter("is_reviewed")
    train_reviews = reviews.filter(col("reviewed_at") < cutoff)
    model = _fit(_with_features(join_labels(reviewed, train_reviews)))
    model.save(f"{model_folder}/model")

    test_reviews = lookup(
        reviews,
        materialize(train_reviews.select(*REVIEW_JOIN_KEYS).distinct()),
        REVIEW_JOIN_KEYS,
        "left_anti",
    )
    _evaluate(_score(join_labels(reviewed, test_reviews), model)).write.parquet(
        f"{model_folder}/quality"
    )
    logger.info(
        "Quality on held-out boxes: %s",
        boxes.sparkSession.read.parquet(f"{model_folder}/quality").first(),
    )
    return _score(enriched, model).select(*BOX_COLUMNS, "p_false")


def score_boxes(boxes: DataFrame, model_folder: str) -> DataFrame:
    """Predict `p_false` with a saved model, keeping only boxes with a non-null frame and finite geometry."""
    model = PipelineModel.load(f"{model_folder}/model")
    return _score(_with_streak_features(boxes), model).select(*BOX_COLUMNS, "p_false")


def _with_streak_features(boxes: DataFrame) -> DataFrame:
    """Return the scorable boxes joined with the `STREAK_FEATURES` of their streak."""
    gaps = frames_between("previous_streak_end", "start_frame"), frames_between(
        "end_frame", "next_streak_start"
    )
    derived = {
        "fill": col("n_boxes") / (col("duration") + 1.0),
        "isolation": least(*gaps),
    }
    stats = compute_recording_stats(boxes)
    streaks, slots = STREAK_FINDER.find_by_recording(GRID.place(boxes), stats)
    features = (col(name).cast("float") for name in STREAK_FEATURES)
    scorable = boxes.filter(isnotnull("frame") & has_finite_geometry())
    projected = scorable.select(*BOX_COLUMNS, *({"confidence"} & set(boxes.columns)))
    return STREAK_FINDER.index(
        streaks.withColumns(derived), *features, slots=slots
    ).attach(stats.gather(projected), GRID.cell())


def _with_features(boxes: DataFrame) -> DataFrame:
    """Assemble the box, streak and cell features into the `signals` array column."""
    confidence = (
        col("confidence") if "confidence" in boxes.columns else lit(MISSING_VALUE)
    )
    size = sqrt(col("width") * col("height"))
    aspect_ratio = try_divide("width", "height")
    features = [
        *map(col, STREAK_FEATURES),
        confidence,
        center_x(),
        center_y(),
        size,
        aspect_ratio,
    ]
    # Cast to float to drop the low-order bits of the standard deviations, which depend on summation order.
    rounded = (feature.cast("float") for feature in features)
    imputed = array(
        *(
            when(is_finite(feature), feature).otherwise(MISSING_VALUE)
            for feature in rounded
        )
    )
    return boxes.withColumn("signals", imputed)


def _label() -> Column:
    return (~col("is_real")).cast("double").alias("label")


def _has_both_labels(df: DataFrame) -> bool:
    return df.select("label").distinct().count() == 2


def _fit(examples: DataFrame) -> PipelineModel:
    """Train a random forest, or return an empty pipeline if either class is missing."""
    training = materialize(examples.groupBy("signals", _label()).count())
    if not _has_both_labels(training):
        return PipelineModel([])
    # Bootstrap sampling is per partition, so partition and sort by value to make training reproducible.
    n_partitions = math.ceil(training.count() / EXAMPLES_PER_TASK)
    partitioned = training.repartition(n_partitions, "signals").sortWithinPartitions(
        "signals", "label"
    )
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=8, minInstancesPerNode=3, weightCol="count", seed=0
    )
    return PipelineModel(
        [forest.fit(partitioned.withColumn("features", array_to_vector("signals")))]
    )


def _score(boxes: DataFrame, model: PipelineModel) -> DataFrame:
    featurized = _with_features(boxes).withColumn(
        "features", array_to_vector("signals")
    )
    probability = (
        least(vector_to_array("probability")[1], lit(1.0)) if model.stages else lit(0.5)
    )
    return model.transform(featurized).withColumn("p_false", probability)


def _evaluate(held_out: DataFrame) -> DataFrame:
    """Return a single row of ROC AUC and calibration metrics for the held-out set."""
    scores = materialize(held_out.select("p_false", _label()))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_false")
    return scores.agg(
        count("*").alias("n_held_out"),
        lit(evaluator.evaluate(scores) if _has_both_labels(scores) else None)
        .cast("double")
        .alias("area_under_roc"),
        avg("label").alias("false_share"),
        avg("p_false").alias("mean_p_false"),
    )
