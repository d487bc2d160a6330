"""Language identification from averaged subword embeddings (based on Joulin et al., "Bag of Tricks", 2016).

Character n-grams of each word are hashed into an embedding table, mean-pooled over the text, and passed through
a linear layer and a softmax. Both layers are trained with stochastic gradient descent. A held-out set is then
used to calibrate the probabilities and choose the rejection thresholds.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from boxsift.llm.batches import annotate, broadcast_model, whole_text
from boxsift.llm.ragged import Ragged
from boxsift.llm.sampling import sample_per_label
from boxsift.llm.words import fold_code_points, letters

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NO_NGRAM = 0

CALIBRATION_SPLIT_MODULUS = 5
PASSAGE_WORDS = (1, 2, 4, 8, 16, 32, 64)
PASSAGES_PER_STEP = 64
MIN_STEPS = 300
EMBEDDING_RATE = 4.0
OUTPUT_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose size is independent of the corpus.

    Logits are scaled by ``sharpness * n_ngrams ** growth``, because mean pooling discards the number of n-grams
    supporting a prediction. `min_known` is the minimum fraction of a text's n-grams that must have been seen in
    training for the prediction to be accepted.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.65
    min_known: float = 0.25

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        docs_per_language: int = 2000,
        bytes_per_language: int = 1_000_000,
    ) -> Self:
        """Fit on a sample, capped per language, of the documents that have a label and at least one letter."""
        labelled = docs.select(
            col(label).cast("string").alias("label"), whole_text().alias("text")
        )
        valid_docs = labelled.filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
        return cls.from_sample(
            sample_per_label(valid_docs, docs_per_language, bytes_per_language)
        )

    @classmethod
    def from_sample(
        cls,
        sample: Mapping[str, Sequence[str]],
        precision: float = 0.98,
        max_loss: float = 0.005,
        bucket_bits: int = 18,
        dimensions: int = 16,
    ) -> Self:
        """Fit on the given texts for each language. An empty sample produces a model with no languages.

        Every fifth text is held out for calibration. `min_score` is raised from 0.65 until accepted predictions
        reach the target `precision`. Noisy labels can make that unreachable, so `max_loss` caps the fraction of
        correctly classified texts that may be rejected.
        """
        rng = np.random.default_rng(0)
        training = []
        calibration = []
        for language_id, texts in enumerate(sample.values()):
            for i, text in enumerate(texts, 1):
                if i % CALIBRATION_SPLIT_MODULUS:
                    training += [
                        (passage, language_id) for passage in _split_passages(text, rng)
                    ]
                else:
                    calibration.append((text, language_id))
        embeddings = np.zeros((2**bucket_bits + 1, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, len(sample))).astype(
            np.float32
        )
        if training:
            _train_sgd(embeddings, output, training, rng)
        model = cls(tuple(sample), embeddings, output)
        if not calibration:
            return model
        return model._tempered(calibration, rng)._with_limits(
            calibration, precision, max_loss
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as `lang_pred`, its calibrated probability as `score`, and a `rejected` flag.

        A text is rejected if its score is below `min_score` or too few of its n-grams are known, as with an
        unseen script. Null texts and texts with no letters are labelled ``und``, scored 0 and rejected, as is
        every text if the model has no languages. Ties go to the first language. Does not trigger a shuffle.
        """
        table = broadcast_model(docs.sparkSession, self._evidence_table())
        predict = replace(self, embeddings=None)._verdicts

        def predict_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
            return predict(*_mean_pool(table.value, texts.to_pylist()))

        return annotate(
            docs,
            predict_batch,
            "lang_pred string, score double, rejected boolean",
            whole_text(),
        )

    def _evidence_table(self) -> np.ndarray:
        """Return each bucket's logits and a flag that is 1 if the bucket was seen in training.

        The output layer is linear, so it can be applied before mean pooling.
        """
        return np.column_stack(
            [self.embeddings @ self.output, self.embeddings.any(axis=1)]
        )

    def _log_probabilities(
        self, pooled: np.ndarray, n_ngrams: np.ndarray
    ) -> np.ndarray:
        return _log_softmax(
            pooled[:, :-1] * (self.sharpness * n_ngrams**self.growth)[:, None]
        )

    def _verdicts(
        self, pooled: np.ndarray, n_ngrams: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if not self.languages:
            return (
                np.full(len(n_ngrams), UNDETERMINED),
                np.zeros(len(n_ngrams)),
                np.ones(len(n_ngrams), bool),
            )
        probs = np.exp(self._log_probabilities(pooled, n_ngrams))
        predictions = np.where(
            n_ngrams > 0, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(n_ngrams > 0, probs.max(axis=1), 0.0)
        return (
            predictions,
            scores,
            (scores < self.min_score) | (pooled[:, -1] < self.min_known),
        )

    def _evidence(self, texts: Sequence[str]) -> list[np.ndarray]:
        table = self._evidence_table()
        pooled_batches = (
            _mean_pool(table, batch)
            for batch in itertools.batched(texts, PASSAGES_PER_STEP)
        )
        return [np.concatenate(column) for column in zip(*pooled_batches)]

    def _tempered(
        self, examples: Sequence[tuple[str, int]], rng: np.random.Generator
    ) -> Self:
        """Grid-search the temperature scaling parameters and return the model with the highest label likelihood.

        Each full text has weight 1, and its passages have a combined weight of 1.
        """
        splits = ((_split_passages(text, rng), label) for text, label in examples)
        passage_examples = [
            (passage, label, 1 / len(passages))
            for passages, label in splits
            for passage in passages
        ]
        texts, labels, weights = zip(
            *((*example, 1) for example in examples), *passage_examples
        )
        features = self._evidence(texts)
        label_indices = (np.arange(len(labels)), np.array(labels))
        grid = itertools.product(np.geomspace(1 / 64, 4, 17), np.linspace(0, 0.75, 4))
        return max(
            (
                replace(self, sharpness=sharpness, growth=growth)
                for sharpness, growth in grid
            ),
            key=lambda model: model._log_probabilities(*features)[label_indices]
            @ weights,
        )

    def _with_limits(
        self, examples: Sequence[tuple[str, int]], precision: float, max_loss: float
    ) -> Self:
        texts, labels = zip(*examples)
        pooled, n_ngrams = self._evidence(texts)
        probs = np.exp(self._log_probabilities(pooled, n_ngrams))
        by_score_desc = np.argsort(-probs.max(axis=1), kind="stable")
        scores = probs.max(axis=1)[by_score_desc]
        correct = (probs.argmax(axis=1) == labels)[by_score_desc]
        n_precise = (
            np.flatnonzero(
                np.cumsum(correct) >= precision * np.arange(1, len(labels) + 1)
            ).max(initial=-1)
            + 1
        )
        min_accepted = (
            np.searchsorted(np.cumsum(correct), (1 - max_loss) * (correct.sum() + 1))
            + 1
        )
        max_rejected_score = scores[max(n_precise, min_accepted) :].max(initial=0)
        min_known = np.quantile(pooled[:, -1], max_loss) / 2
        return replace(
            self, min_score=max(self.min_score, max_rejected_score), min_known=min_known
        )


def subword_buckets(texts: Sequence[str], n_buckets: int) -> list[Ragged]:
    """For each n-gram length from 1 up, return the hash bucket of the n-gram ending at each position of each text.

    A word's n-grams include its boundary separators. Positions where no n-gram ends get the bucket `NO_NGRAM`.
    """
    characters = fold_code_points(texts, letters)
    is_letter = characters.values != 0
    shift = 33 - (n_buckets - 1).bit_length()
    hashes = np.ones_like(characters.values)
    is_ngram = is_letter
    buckets = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (np.roll(hashes, 1) ^ characters.values) * np.uint32(0x9E3779B1)
        if length == 2:
            is_ngram = is_letter | np.roll(is_letter, 1)
        elif length > 2:
            is_ngram = is_ngram & np.roll(is_letter, length - 2)
        buckets.append(characters.with_values(((hashes >> shift) + 1) * is_ngram))
    return buckets


def _mean_pool(
    table: np.ndarray, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Average the table rows over each text's n-grams. Return the means and the n-gram counts."""
    sums = n_ngrams = 0
    for buckets in subword_buckets(texts, len(table)):
        sums += (
            buckets.with_values(table.take(buckets.values, axis=0))
            .sums()
            .astype(np.float64)
        )
        n_ngrams += buckets.with_values(buckets.values != NO_NGRAM).sums(np.int64)
    return sums / np.maximum(n_ngrams, 1)[:, None], n_ngrams


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _split_passages(text: str, rng: np.random.Generator) -> list[str]:
    """Split the text into passages of random length. Short passages provide the hard examples."""
    words = text.split()
    split_points = np.cumsum(rng.choice(PASSAGE_WORDS, len(words)))
    bounds = [0, *split_points[split_points < len(words)].tolist(), len(words)]
    passages = (" ".join(words[start:end]) for start, end in itertools.pairwise(bounds))
    return [passage for passage in passages if any(map(str.isalpha, passage))]


def _train_sgd(
    embeddings: np.ndarray,
    output: np.ndarray,
    examples: Sequence[tuple[str, int]],
    rng: np.random.Generator,
) -> None:
    """Train both layers in place using mini-batch SGD with a learning rate that decays linearly to zero."""
    n_steps = max(MIN_STEPS, len(examples) // PASSAGES_PER_STEP + 1)
    for step, batch in enumerate(
        np.resize(rng.permutation(len(examples)), (n_steps, PASSAGES_PER_STEP))
    ):
        passages, labels = zip(*(examples[i] for i in batch))
        buckets = subword_buckets(passages, len(embeddings))
        encoded = pa.array(
            np.concatenate([ngrams.values for ngrams in buckets])
        ).dictionary_encode()
        active = encoded.dictionary.to_numpy()
        flat_indices = (
            np.tile(buckets[0].row_numbers(), MAX_NGRAM_LENGTH) * len(active)
            + encoded.indices.to_numpy()
        )
        counts = (
            np.bincount(flat_indices, minlength=len(batch) * len(active))
            .reshape(len(batch), -1)
            .astype(np.float32)
        )
        active, counts = active[active != NO_NGRAM], counts[:, active != NO_NGRAM]
        # Initialize embeddings lazily on first use, so an all-zero embedding identifies an unseen n-gram.
        uninitialized = active[~embeddings[active].any(axis=1)]
        embeddings[uninitialized] = rng.normal(
            0, 1e-3, (len(uninitialized), len(output))
        )

        frequencies = counts / counts.sum(axis=1, keepdims=True)
        hidden = frequencies @ embeddings[active]
        errors = np.exp(_log_softmax(hidden @ output))
        errors[np.arange(len(batch)), labels] -= 1
        errors *= 1 - step / n_steps
        embeddings[active] -= EMBEDDING_RATE * (frequencies.T @ errors) @ output.T
        output -= OUTPUT_RATE * hidden.T @ errors
