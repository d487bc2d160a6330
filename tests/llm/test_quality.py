"""Tests for the ordinal quality model, evaluated on held-out documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from boxsift.llm import queries
from boxsift.llm.quality import (
    Features,
    QualityModel,
    feature_scales,
    log_likelihood_gradients,
)
from boxsift.llm.sampling import sample_ids_per_label, sample_per_label
from tests.llm.support import documents, make_random_words
from tests.support import to_tuples

RATINGS_SCHEMA = "doc_id long, grade double"


def test_log_likelihood_gradients_match_finite_differences():
    scores = np.array([0.3, -2, 1.5])
    levels = np.arange(3)
    thresholds = np.array([-1, 0.5])

    def log_likelihood(cutpoints):
        tail_probs = 1 / (
            1 + np.exp(np.array([-np.inf, *cutpoints, np.inf]) - scores[:, None])
        )
        return np.log(tail_probs[levels, levels] - tail_probs[levels, levels + 1])

    grad_lower, grad_upper = log_likelihood_gradients(scores, thresholds, levels)
    for i, delta in enumerate(1e-6 * np.eye(2)):
        numeric_grad = (
            log_likelihood(thresholds + delta) - log_likelihood(thresholds)
        ) / 1e-6
        assert grad_upper * (levels == i) + grad_lower * (
            levels == i + 1
        ) == pytest.approx(numeric_grad, abs=1e-4)


def test_features_are_scaled_by_discriminative_power():
    informative = [0, 0, 0.1, 0.1]
    uncorrelated = [0, 1, 0, 1]
    constant = [0.3] * 4
    rows, buckets = np.divmod(np.arange(12), 3)
    features = Features(
        rows, buckets, np.column_stack([informative, uncorrelated, constant]).ravel()
    )
    assert feature_scales(features, 3, np.array([0, 0, 1, 1])) == pytest.approx(
        [1 / 0.05, 0, 0]
    )


def test_predicts_grade_from_few_informative_words_in_long_texts(spark):
    rng = Random(0)
    common = make_random_words(rng, 400)
    informative = make_random_words(rng, 8, "aeiou")
    grades = [float(doc_id % 8 > 0) for doc_id in range(640)]
    texts = [
        rng.choices(common, k=200) + rng.choices(informative, k=0 if grade else 3)
        for grade in grades
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    model = QualityModel.fit(
        docs, spark.createDataFrame(list(enumerate(grades[:240])), RATINGS_SCHEMA)
    )
    held_out = model.score(docs.filter("doc_id >= 240"), min_grade=1).collect()
    keep_rates = {
        grade: np.mean([row.kept for row in held_out if grades[row.doc_id] == grade])
        for grade in (0, 1)
    }
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_recovers_five_ordered_grades(spark):
    rng = Random(0)
    good_words = make_random_words(rng, 30)
    bad_words = make_random_words(rng, 30)
    grades = [(1, 2, 3, 4, 6)[doc_id % 5] for doc_id in range(600)]
    texts = (
        " ".join(
            rng.choices(good_words, k=10 * grade)
            + rng.choices(bad_words, k=70 - 10 * grade)
        )
        for grade in grades
    )
    docs = documents(spark, enumerate(texts))
    ratings = [
        *enumerate(map(float, grades[:500])),
        (1, None),
        (None, 1.0),
        (9999, 1.0),
    ]
    model = QualityModel.fit(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert model.grades == (1, 2, 3, 4, 6) and all(np.diff(model.thresholds) > 0)
    held_out = model.score(docs.filter("doc_id >= 500"), min_grade=3.5).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in held_out])
        < 0.25
    )
    assert np.mean([row.kept == (grades[row.doc_id] >= 4) for row in held_out]) > 0.95


def test_keeps_held_out_prose_and_rejects_low_quality_text(spark, larger_sample_dir):
    labels = spark.read.parquet(str(larger_sample_dir / "labels.parquet"))
    graded = (
        queries.quality_grades(spark, str(larger_sample_dir))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    keep_rates = dict(
        to_tuples(
            graded.filter("toxic = 0")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.05


@pytest.mark.parametrize(
    ("ratings", "verdict"), [([], (None, None, True)), ([(1, 2.0)], (2, 0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, verdict):
    docs = documents(spark, [(1, "text")])
    scored = QualityModel.fit(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    ).score(docs, min_grade=3)
    assert to_tuples(scored.select("expected_grade", "tail_probability", "kept")) == [
        verdict
    ]


def test_samples_are_bounded_and_include_rare_labels(spark):
    rows = [("common", f"text {n}") for n in range(2000)] + [
        ("long", f"{n:1000}") for n in range(200)
    ]
    labelled = spark.createDataFrame(
        rows + [("rare", "copy")] * 500, "label string, text string"
    )
    sample = sample_per_label(labelled, max_rows=100, max_bytes=30_000)
    assert (
        70 < len(sample["common"]) <= 100
        and 15 < len(sample["long"]) < 45
        and sample["rare"] == ["copy"]
    )


def test_id_sample_size_does_not_grow_with_rating_count(spark):
    for n_ratings in (2000, 200_000):
        ratings = spark.range(n_ratings).select(
            col("id").alias("doc_id"), (col("id") < 7).alias("label")
        )
        sample_sizes = dict(
            to_tuples(sample_ids_per_label(ratings, 100).groupBy("label").count())
        )
        assert sample_sizes[True] == 7 and 70 < sample_sizes[False] < 130
