"""Tests that the compiled transducer's token counts exactly match the tokenizers library."""

from random import Random

import numpy as np
import pytest

from boxsift.llm import queries, token_counts
from boxsift.llm.transducer import CountingTransducer
from tests.llm.support import make_fuzz_texts, load_tokenizer
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


def reference_token_counts(tokenizer, texts) -> list[int]:
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_token_budget_reports_bytes_tokens_and_overflow(
    spark, tokenizer, corpus_dir, corpus_texts
):
    counts = reference_token_counts(tokenizer, corpus_texts.values())
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(corpus_texts.items(), counts)
    ]
    assert_same_rows(queries.token_budget(spark, str(corpus_dir)), expected)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {
            "CHUNK_LENGTH": 7,
            "LOOKBACK": 1,
            "CHUNKS_PER_WINDOW": 40,
            "REMEMBERED_TRANSITIONS": 20_000,
        },
    ],
    ids=["usual", "short chunks and little memory"],
)
def test_counts_are_independent_of_chunk_boundaries(tokenizer, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_counts, name, value)
    rng = Random(0)
    vocabulary = [tokenizer.decode([token_id]).strip() for token_id in range(50_000)]
    texts = make_fuzz_texts(500) + [
        "x" + unit * (3001 // len(unit))
        for unit in ("a", "-", " ", "\n", "0", "abc", "日本")
    ]
    texts += ["".join(rng.choices(vocabulary, k=20)) for _ in range(200)]
    texts += ["".join(chr(rng.randrange(0xE000, 0x20000)) for _ in range(500))]
    assert token_counts.count_texts(
        CountingTransducer(tokenizer), texts
    ).tolist() == reference_token_counts(tokenizer, texts)


def test_prefix_scan_matches_sequential_transitions():
    transitions, emitted = np.random.default_rng(0).integers(0, 3, (2, 21, 3))
    scan_states, scan_counts = token_counts.prefix_scan(transitions, emitted)
    states, counts = np.arange(3), 0
    for chunk in range(len(transitions)):
        states, counts = transitions[chunk, states], counts + emitted[chunk, states]
        assert (scan_states[chunk].tolist(), scan_counts[chunk].tolist()) == (
            states.tolist(),
            counts.tolist(),
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountingTransducer(load_tokenizer("word_bpe_49k.json"))
