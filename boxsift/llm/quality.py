"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed features scores each text, and ascending thresholds separate the grades:
P(grade > k-th grade) = sigmoid(score - threshold k). Unlike with separate classifiers per grade, the tail
probabilities are always monotonic, and every rating helps train the same shared weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit

from boxsift.llm.batches import annotate, broadcast_model, whole_text
from boxsift.llm.ragged import splitmix64
from boxsift.llm.sampling import sample_ids_per_label, sample_per_label
from boxsift.llm.words import word_hashes
from boxsift.operators.joins import broadcast_if_small
from boxsift.workspace import materialize

TEXTS_PER_BATCH = 256
MIN_TEXTS_PER_FEATURE = 3
MIN_VARIANCE = 1e-10
N_STEPS = 300
WEIGHT_RATE = 1.0
THRESHOLD_RATE = 0.1


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per bucket."""
        return np.bincount(self.rows, self.values * weights[self.buckets], n_rows)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the ascending `grades`, the thresholds between adjacent grades, and the shared weights."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        docs_per_grade: int = 4000,
        bytes_per_grade: int = 4_000_000,
        bucket_bits: int = 20,
        l1_penalty: float = 1.0,
    ) -> Self:
        """Fit on a stratified sample of `ratings` (`doc_id` and a numeric `grade`), within the per-grade limits.

        Each grade's sample is weighted by that grade's proportion of all ratings. `l1_penalty` applies to the
        weights in the units of `feature_scales`. Ids are sampled before their texts are joined, so only the ids
        and the sample are shuffled.

        Ratings with a null or no matching document are ignored, and a text with several grades counts toward each.
        With a single grade the model always predicts that grade, and with no ratings it predicts null.
        """
        grade = col("grade").cast("double").alias("label")
        doc_ids = docs.select("doc_id").distinct().hint("merge")
        rated = materialize(
            ratings.select("doc_id", grade)
            .dropna()
            .distinct()
            .join(doc_ids, "doc_id", "left_semi")
        )
        sampled_ids = broadcast_if_small(sample_ids_per_label(rated, docs_per_grade))
        labelled = docs.select("doc_id", whole_text().alias("text")).join(
            sampled_ids, "doc_id"
        )
        sample = sample_per_label(labelled, docs_per_grade, bytes_per_grade)
        weights = np.zeros(2**bucket_bits, np.float32)
        if len(sample) < 2:
            return cls(tuple(sample), np.zeros(0), weights)
        n_ratings = dict(
            rated.filter(col("label").isin(list(sample)))
            .groupBy("label")
            .count()
            .collect()
        )
        priors = np.array([n_ratings[label] for label in sample]) / sum(
            n_ratings.values()
        )
        levels = np.repeat(
            np.arange(len(sample)), [len(texts) for texts in sample.values()]
        )
        buckets, features = _training_matrix(
            [text for texts in sample.values() for text in texts], len(weights)
        )
        scales = feature_scales(features, len(buckets), levels)
        scaled = features._replace(values=features.values * scales[features.buckets])
        fitted_weights, thresholds = _maximize_likelihood(
            scaled, len(buckets), levels, priors, l1_penalty
        )
        weights[buckets] = fitted_weights * scales
        return cls(tuple(sample), thresholds, weights)

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` (the probability of `min_grade` or higher) and `kept`.

        `kept` is true if that probability is at least `min_probability`, or if the model has no grades to
        predict. A null text is scored as an empty string. No shuffle is required.
        """
        weights = broadcast_model(docs.sparkSession, self.weights)

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            return [
                hashed_features(texts.to_pylist(), len(weights.value)).times(
                    weights.value, len(texts)
                )
            ]

        scored = annotate(docs, score_texts, "quality_score double", whole_text())
        one_or_null = lit(1.0 if self.grades else None).cast("double")
        tails = [
            one_or_null,
            *(
                1 / (1 + exp(float(cutoff) - col("quality_score")))
                for cutoff in self.thresholds
            ),
        ]
        grade_deltas = np.diff(self.grades, prepend=0).tolist()
        tail_prob = next(
            (prob for grade, prob in zip(self.grades, tails) if grade >= min_grade),
            one_or_null * 0,
        )
        return scored.withColumns(
            {
                "expected_grade": sum(
                    (delta * prob for delta, prob in zip(grade_deltas, tails)),
                    one_or_null * 0,
                ),
                "tail_probability": tail_prob,
                "kept": coalesce(tail_prob >= min_probability, lit(True)),
            }
        )


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to grades: 3 clean prose, 2 toxic prose, 1 junk, 0 toxic junk."""
    return labels.select(
        "doc_id", (2 * col("quality") + 1 - col("toxic")).alias("grade")
    )


def hashed_features(texts: Sequence[str], n_buckets: int) -> Features:
    """Build hashed features for words and word shapes: square-root term frequencies and a repetition score."""
    parts = []
    for salt, words in enumerate(
        (word_hashes(texts, _character_shape), word_hashes(texts))
    ):
        distinct, counts = words.tally()
        freqs = distinct.with_values(counts / distinct.spread(words.lengths))
        parts.append(
            (
                distinct.row_numbers(),
                splitmix64(distinct.values + np.uint64(salt)),
                np.sqrt(freqs.values),
            )
        )
        repeat_rate = freqs.with_values(
            freqs.values * (counts - 1) / distinct.spread(words.lengths)
        ).sums()
        parts.append(
            (
                np.arange(len(texts)),
                np.full(len(texts), salt, np.uint64),
                np.sqrt(repeat_rate),
            )
        )
    rows, hashes, values = map(np.concatenate, zip(*parts))
    return Features(rows, (hashes % np.uint64(n_buckets)).view(np.int64), values)


def _character_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character


def _training_matrix(
    texts: Sequence[str], n_buckets: int
) -> tuple[np.ndarray, Features]:
    """Return the buckets that meet the minimum document frequency, and the features reindexed to those buckets."""
    parts = [
        hashed_features(batch, n_buckets) for batch in batched(texts, TEXTS_PER_BATCH)
    ]
    parts = [
        part._replace(rows=part.rows + i * TEXTS_PER_BATCH)
        for i, part in enumerate(parts)
    ]
    rows, buckets, values = map(np.concatenate, zip(*parts))
    is_common = np.bincount(buckets, minlength=n_buckets) >= MIN_TEXTS_PER_FEATURE
    mask = is_common[buckets]
    return np.flatnonzero(is_common), Features(
        rows[mask], (np.cumsum(is_common) - 1)[buckets[mask]], values[mask]
    )


def feature_scales(
    features: Features, n_buckets: int, levels: np.ndarray
) -> np.ndarray:
    """Return each bucket's correlation ratio with the grades divided by its standard deviation, or 0 if constant.

    This scaling turns the L1 penalty into an adaptive lasso. With a uniform penalty, a slur that makes up 1% of a
    text needs such a large weight that it is cheaper for the model to overfit on the text's common words.
    """
    n_texts = np.bincount(levels)
    flat_indices = features.buckets * len(n_texts) + levels[features.rows]
    sums = np.bincount(flat_indices, features.values, n_buckets * len(n_texts)).reshape(
        n_buckets, len(n_texts)
    )
    means = sums.sum(axis=1) / len(levels)
    between_grade_var = (sums / n_texts - means[:, None]) ** 2 @ n_texts / len(levels)
    variances = (
        np.bincount(features.buckets, features.values**2, n_buckets) / len(levels)
        - means**2
    )
    return np.divide(
        np.sqrt(between_grade_var),
        variances,
        out=np.zeros(n_buckets),
        where=variances > MIN_VARIANCE,
    )


def log_likelihood_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's log-likelihood gradients with respect to its level's lower and upper thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[levels], bounds[levels + 1]
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    return -_sigmoid(lower - scores) - gap_term, _sigmoid(scores - upper) + gap_term


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _maximize_likelihood(
    features: Features,
    n_weights: int,
    levels: np.ndarray,
    priors: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with Adam, applying L1 soft-thresholding to the weights after each step.

    The thresholds are parameterized as the first threshold and the logs of the gaps, which keeps them ordered.
    """
    sample_weights = (priors * len(levels) / np.bincount(levels))[levels]
    cumulative_priors = np.cumsum(priors)[:-1]
    thresholds = np.log(cumulative_priors / (1 - cumulative_priors))
    params = np.concatenate(
        [np.zeros(n_weights), thresholds[:1], np.log(np.diff(thresholds))]
    )
    weights = params[:n_weights]
    threshold_params = params[n_weights:]
    learning_rates = np.repeat(
        [WEIGHT_RATE, THRESHOLD_RATE], [n_weights + 1, len(threshold_params) - 1]
    )
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, N_STEPS + 1):
        bound_grads = log_likelihood_gradients(
            features.times(weights, len(levels)), thresholds, levels
        )
        d_lower, d_upper = (sample_weights * grad for grad in bound_grads)
        d_weights = -np.bincount(
            features.buckets,
            features.values * (d_lower + d_upper)[features.rows],
            n_weights,
        )
        d_thresholds = (
            np.bincount(levels, d_lower)[1:] + np.bincount(levels, d_upper)[:-1]
        )
        d_threshold_params = np.cumsum(d_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.append(d_weights, d_threshold_params)
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 100)
        step_sizes = (
            learning_rates
            * (1 - step / (N_STEPS + 1))
            / (np.sqrt(second_moment) + 1e-8)
        )
        params += step_sizes * first_moment
        weights -= np.clip(
            weights,
            -l1_penalty * step_sizes[:n_weights],
            l1_penalty * step_sizes[:n_weights],
        )
        thresholds = np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )
    return weights, thresholds
