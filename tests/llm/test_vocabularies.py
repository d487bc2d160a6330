"""Tests that word-by-word encoding yields the same token IDs as encoding full texts with the tokenizers library."""

from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boxsift.llm import vocabularies
from boxsift.llm.byte_bpe import tokenizer_from_ranks
from boxsift.llm.vocabularies import (
    LATIN_LETTERS,
    WordwiseEncoder,
    build_translation_table,
    tokenizer_file,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_fuzz_texts,
    load_tokenizer,
    make_random_words,
)


def assert_encoding_matches_reference(tokenizer: Tokenizer) -> None:
    rng = Random(0)
    encoder = WordwiseEncoder(tokenizer)
    alphabets = (LATIN_LETTERS, "aAbBéÉİıßŉ", "aeΣ́'sß1\n")
    mixed_texts = [
        " ".join(make_random_words(rng, 500, alphabet)) for alphabet in alphabets
    ] + [" ".join(LATIN_LETTERS)]
    for texts in (
        mixed_texts,
        [text or "" for text in EDGE_CASE_TEXTS[:-1]],
        make_fuzz_texts(100),
        mixed_texts,
        [""],
    ):
        ids = encoder.encode(pa.array(texts)).to_lists().to_pylist()
        assert ids == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_use_fast_path(name):
    tokenizer = load_tokenizer(name)
    assert build_translation_table(tokenizer) is not None
    assert_encoding_matches_reference(tokenizer)


def test_fast_path_is_disabled_when_tokenizer_splits_on_uppercase():
    pattern = r" ?\p{Lu}*\p{Ll}+| ?\p{L}+| ?[^\s\p{L}]+|\s+(?!\S)|\s+"
    tokenizer = tokenizer_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"), pattern)
    assert build_translation_table(tokenizer) is None
    assert_encoding_matches_reference(tokenizer)


def test_matches_added_token_inside_plain_word():
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    tokenizer.add_tokens(["aB"])
    assert_encoding_matches_reference(tokenizer)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 1000)
    assert_encoding_matches_reference(load_tokenizer("word_bpe_49k.json"))
