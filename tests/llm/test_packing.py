"""Tests that sequence packing preserves all tokens, adds no padding and never mixes documents."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from boxsift.llm import packing, queries
from tests.llm.support import documents, load_tokenizer
from tests.support import assert_same_rows, to_tuples


def test_piece_lengths_follow_binary_decomposition():
    lengths = packing.piece_lengths(np.array([1, 2048, 2600, 4099]), 2048)
    assert [lengths[row].tolist() for row in range(4)] == [
        [1],
        [2048],
        [2048, 512, 32, 8],
        [2048, 2048, 2, 1],
    ]


def test_pieces_cover_document_token_ids_in_order(spark, corpus_dir, corpus_texts):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    pieces_by_doc = defaultdict(list)
    rows = queries.packing_manifest(spark, str(corpus_dir)).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in sorted(rows):
        pieces_by_doc[row.doc_id].append(row)
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.length, piece.doc_tokens, piece.offset) == (
                start,
                2**piece.bucket,
                len(ids),
                0,
            )
            assert piece.length <= 2048 and piece.ids_crc32 == crc32(
                ids[start : start + piece.length]
            )
            start += piece.length
        assert start == len(ids)


def test_buckets_fill_batches_regardless_of_partitioning(spark, tmp_path):
    docs = documents(
        spark,
        [(None, "a b c"), *[(7, "a b c")] * 2, *((n, "a b c d") for n in range(6))],
    )
    tokenizer = load_tokenizer("word_bpe_49k.json")
    sequences, repartitioned = (
        packing.pack(df, tokenizer, 1, 4, n_shards=1)
        for df in (docs, docs.repartition(2))
    )
    assert_same_rows(sequences, repartitioned)
    batches = (
        packing.with_batches(sequences, 16)
        .groupBy("batch_id", "length")
        .count()
        .drop("batch_id")
    )
    assert sorted(to_tuples(batches)) == [(1, 6), (4, 1), (4, 4), (4, 4)]
    packing.write_buckets(sequences, str(tmp_path / "buckets"))
    assert {partition_dir.name for partition_dir in tmp_path.glob("buckets/*/")} == {
        "length=1",
        "length=4",
    }


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(
            documents(spark, []),
            load_tokenizer("word_bpe_49k.json"),
            1,
            max_length=1000,
        )
