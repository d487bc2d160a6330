"""Tests for byte-level BPE: token IDs against tiktoken, offsets against the tokenizers library, and round trips."""

import base64
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import pre_tokenizers

from boxsift.llm import byte_bpe, queries
from boxsift.llm.vocabularies import WordwiseEncoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    load_tokenizer,
)
from tests.support import assert_same_rows


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_digests_match_tiktoken_ids_and_original_text(spark, corpus_dir, corpus_texts):
    encoding = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, str(corpus_dir)), expected)


def test_ids_offsets_and_round_trip_with_multilingual_vocabulary(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(200)]
    tokenizer = byte_bpe.tokenizer_from_ranks(tokenizer_file(name))
    encoding = build_tiktoken_encoding(name)
    for row in byte_bpe.decode(
        byte_bpe.encode(documents(spark, enumerate(texts)), tokenizer), tokenizer
    ).collect():
        text = row.text or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets
        assert (row.decoded_text, row.unfinished) == (text, b"")


def test_decode_handles_partial_characters_and_invalid_ids(spark):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    letter, emoji_head, emoji_tail = tokenizer.encode("a😀").ids
    id_lists = [
        [letter, emoji_head, emoji_tail],
        [letter, emoji_head],
        [emoji_tail, letter],
        [-1, None, 10**9],
        [50256],
        None,
    ]
    decoded = byte_bpe.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>"),
        tokenizer,
    )
    texts, incomplete_bytes = zip(
        *decoded.orderBy("n").select("decoded_text", "unfinished").collect()
    )
    assert texts == ("a😀", "a", "\ufffda", "\ufffd" * 3, "<|endoftext|>", "")
    assert incomplete_bytes == (b"", b"\xf0\x9f\x98", b"", b"", b"", b"")


def test_byte_alphabet_matches_tokenizers_library():
    assert sorted(byte_bpe.byte_alphabet()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


def test_rejects_tokenizer_that_adds_prefix_space():
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="on its own"):
        WordwiseEncoder(tokenizer)
