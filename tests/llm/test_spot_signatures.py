"""Tests of spot signatures against a word-by-word reference, and of their clusters against all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest

from boxsift.llm.spot_signatures import (
    ANCHORS,
    STOPWORDS,
    SpotSignatures,
    fingerprint_classes,
    with_similarity,
)
from tests.llm.support import (
    brute_force_clusters,
    documents,
    replace_random_words,
    make_random_words,
)
from tests.support import assert_same_rows, to_tuples

PAIR = {"left": "one", "right": "other"}


def reference_signatures(text: str, spots: SpotSignatures) -> Counter:
    tokens = re.findall(r"[^\W_]+", text.lower())
    anchors = ANCHORS.split()
    stopwords = (ANCHORS + STOPWORDS).split()
    chains, position = Counter(), 0
    for is_anchor, run in groupby(tokens, anchors.__contains__):
        run = list(run)
        for word in run:
            position += 1
            if is_anchor or len(run) > spots.longest_gap or len(run) == len(tokens):
                content_words = [
                    token for token in tokens[position:] if token not in stopwords
                ]
                chains[
                    word, *content_words[:: spots.spot_distance][: spots.chain_length]
                ] += 1
    return chains or Counter([text])


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def make_random_prose(rng: Random, n_words: int) -> list[str]:
    return [
        rng.choice(("the", "is", "of", word, word, word))
        for word in make_random_words(rng, n_words)
    ]


@pytest.mark.parametrize(
    "spots",
    [SpotSignatures(), SpotSignatures(chain_length=3, spot_distance=2, longest_gap=2)],
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, spots):
    rng = Random(0)
    texts = ["", "?", "The", "of and"]
    texts += [
        " ".join(rng.choices(["The", "a,", "of", "bee", "Hive.", "wax"], k=n))
        for n in range(1, 40)
    ]
    pairs = list(combinations([*texts, *texts[:6]], 2))
    fingerprints = spots.fingerprint(
        spark.createDataFrame(pairs, "one string, other string"), PAIR
    )
    expected = [
        (
            left,
            right,
            jaccard(
                reference_signatures(left, spots), reference_signatures(right, spots)
            ),
        )
        for left, right in pairs
    ]
    assert_same_rows(
        with_similarity(fingerprints, "left", {"likeness": "right"}).drop(*PAIR),
        expected,
    )
    pruned = (
        with_similarity(fingerprints, "left", {"likeness": "right"}, threshold=0.4)
        .drop(*PAIR)
        .dropna()
    )
    assert_same_rows(pruned, [row for row in expected if row[2] >= 0.4])


def test_fingerprint_ignores_page_boilerplate(spark):
    body = "The queen is laying eggs while a worker guards the narrow entrance."
    pages = [
        (
            f"Home | News | Login\n{body}\nShare Print",
            f"Buy now! {body.upper()} Contact",
        )
    ]
    fingerprints = SpotSignatures().fingerprint(
        spark.createDataFrame(pages, "one string, other string"), PAIR
    )
    assert to_tuples(fingerprints.selectExpr("`left` = `right`")) == [(True,)]


def test_fingerprint_classes_match_brute_force_clusters(spark):
    rng, spots = Random(0), SpotSignatures()
    originals = [make_random_prose(rng, rng.randrange(5, 150)) for _ in range(25)]
    mutated = (
        replace_random_words(rng, words, rng.randrange(5)) for words in originals * 5
    )
    variants = [words[: rng.randint(len(words) // 2, 150)] for words in mutated]
    texts = [None, "", *map(" ".join, originals + variants)]
    fingerprints = {
        doc_id: reference_signatures(text or "", spots)
        for doc_id, text in enumerate(texts)
    }
    expected = brute_force_clusters(
        fingerprints, lambda left, right: jaccard(left, right) >= 0.75
    )
    assert 27 < sum(is_kept for *_, is_kept in expected) < 100
    docs = documents(spark, [*enumerate(texts), (None, ""), (1, "")])
    assert_same_rows(fingerprint_classes(docs, spots, 0.75), expected)
