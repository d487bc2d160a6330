"""Tests for MinHash signatures against their expected match rate, and clusters against an all-pairs comparison."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from boxsift.llm.dart_minhash import signatures
from boxsift.llm.linking import find_spanning_edges
from boxsift.llm.near_duplicates import NearDuplicates
from boxsift.llm.ragged import Ragged, running_total, splitmix64
from tests.llm.support import documents, make_random_words
from tests.support import assert_same_rows


def to_hashed_ragged(rows) -> Ragged:
    return Ragged(
        splitmix64(np.concatenate(rows)),
        running_total(np.array([len(row) for row in rows])),
    )


def shingles(words: list[str]) -> Counter:
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter(
        {shingle: 1 + int(math.log(count)) for shingle, count in counts.items()}
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 4}),
        ({1: 0.3, 2: 0.5}, {1: 0.6, 3: 0.1}),
        ({1: 1000, 2: 3}, {1: 700, 2: 300}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        (dict.fromkeys(range(90_000), 1), dict.fromkeys(range(60_000), 2)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    weights = np.array([*one.values(), *other.values()])
    left_signature, right_signature = signatures(
        to_hashed_ragged([list(one), list(other)]), weights, 4096
    )
    similarity = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity, abs=0.03
    )
    assert np.array_equal(
        left_signature,
        signatures(to_hashed_ragged([list(one)]), weights[: len(one)], 4096)[0],
    )


def test_cluster_of_n_near_duplicates_yields_n_minus_one_edges():
    sets = to_hashed_ragged([[*range(50), 100 + index] for index in range(300)])
    assert len(find_spanning_edges(sets, np.arange(300), 0.8)) == 299


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_text = " ".join(make_random_words(Random(0), 60_000))
    expected = [
        (1, None),
        (3, "!"),
        (4, "Two words"),
        (6, "a repeated row"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    expected += [
        (7, long_text),
        (10, long_text[:300] + " buy now" * 900),
        (11, long_text[-300:] + " buy now" * 900),
    ]
    duplicates = [
        (2, ""),
        (5, "two, WORDS."),
        (5, "two, WORDS."),
        (6, "a repeated row"),
        (6, "its id again"),
        (8, long_text[9:]),
    ]
    assert_same_rows(
        NearDuplicates()
        .drop(documents(spark, expected + duplicates))
        .select("doc_id", "text"),
        expected,
    )
