"""Tests for language identification on held-out documents."""

from random import Random

import numpy as np
import pytest

from boxsift.llm import queries
from boxsift.llm.language import LanguageModel, subword_buckets
from tests.llm.support import documents, make_random_words
from tests.support import to_tuples

# Two synthetic languages that share most letters, so a single short word is often ambiguous.
ALPHABETS = {"xx": "abcdefghijk", "yy": "bcdefghijkl"}


@pytest.fixture(scope="module")
def model():
    rng = Random(0)
    return LanguageModel.from_sample(
        {
            lang: [" ".join(make_random_words(rng, 200, alphabet)) for _ in range(300)]
            for lang, alphabet in ALPHABETS.items()
        }
    )


def test_subwords_do_not_cross_word_boundaries():
    buckets = subword_buckets(["Ab, ab", "c", "12"], 2**18 + 1)
    n_ngrams = [
        [np.count_nonzero(ngram_buckets[row]) for row in range(3)]
        for ngram_buckets in buckets
    ]
    assert n_ngrams == [[4, 1, 0], [6, 2, 0], [4, 1, 0], [2, 0, 0]]
    assert (
        len(set(np.concatenate([ngram_buckets[0] for ngram_buckets in buckets])) - {0})
        == 8
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus_texts):
    docs = queries.read_documents(spark, str(corpus_dir)).select("doc_id", "lang")
    rows = (
        queries.language_predictions(spark, str(corpus_dir))
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.rejected
                for row in rows
                if row.held_out and row.lang
            ]
        )
        > 0.97
    )
    assert len(rows) == len(corpus_texts) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.lang_pred != "und") == any(map(str.isalpha, corpus_texts[row.doc_id]))
        for row in rows
    )


def test_scores_are_calibrated(spark, model):
    rng = Random(1)
    rows = [
        (0, word, lang)
        for lang, alphabet in ALPHABETS.items()
        for word in make_random_words(rng, 1000, alphabet)
    ]
    predictions = model.identify(documents(spark, rows)).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in predictions])
    assert 0.6 < accuracy < 0.8 and np.mean(
        [row.score for row in predictions]
    ) == pytest.approx(accuracy, abs=0.06)


def test_tolerates_noisy_labels_and_shared_foreign_passage(spark):
    rng = Random(0)
    shared_passage = make_random_words(rng, 30, "mnopqrs")

    def make_page(alphabet: str) -> str:
        return " ".join(
            make_random_words(rng, rng.randint(40, 200), alphabet) + shared_passage
        )

    alphabets = {"xx": "abcdefg", "yy": "mnopqrs"}
    noisy_alphabets = {
        lang: rng.choices([alphabet, *alphabets.values()], (8, 1, 1), k=300)
        for lang, alphabet in alphabets.items()
    }
    model = LanguageModel.from_sample(
        {
            lang: list(map(make_page, sampled))
            for lang, sampled in noisy_alphabets.items()
        }
    )
    predictions = model.identify(
        documents(
            spark,
            [
                (0, make_page(alphabet), lang)
                for lang, alphabet in [*alphabets.items()] * 100
            ],
        )
    )
    assert predictions.filter("lang_pred = lang and not rejected").count() >= 198


def test_rejects_ambiguous_unknown_language_and_non_alphabetic_texts(spark, model):
    texts = [
        " ".join(make_random_words(Random(2), 60, ALPHABETS["yy"])),
        "defg",
        "совсем другой язык",
        "12 + 3",
        None,
    ]
    predictions = (
        model.identify(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.rejected for row in predictions] == [False, True, True, True, True]
    assert predictions[0].lang_pred == "yy" and predictions[2].lang_pred in ALPHABETS
    assert [(row.lang_pred, row.score) for row in predictions[3:]] == [("und", 0)] * 2


@pytest.mark.parametrize(
    ("lang", "verdict"), [(None, ("und", 0, True)), ("en", ("en", 1, False))]
)
def test_fit_with_zero_or_one_language(spark, lang, verdict):
    docs = documents(spark, [(1, "some words", lang)])
    assert to_tuples(
        LanguageModel.fit(docs).identify(docs).select("lang_pred", "score", "rejected")
    ) == [verdict]
