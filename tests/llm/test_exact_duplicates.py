"""Tests for exact duplicate detection by fingerprint exchange, and the Golomb coding it uses."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when, xxhash64

from boxsift.llm import golomb, queries, queries_sql
from boxsift.llm.exact_duplicates import build_candidate_bitmaps
from tests.llm.support import run_sql
from tests.support import assert_same_table


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), min_size=1))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_optimal():
    hashes = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**20, 10_000))
    assert 8 * len(golomb.encode(hashes)) / len(hashes) < 20 + 1.6


def test_query_matches_sql_and_does_not_shuffle_documents(spark, corpus_dir, capsys):
    groups = queries.exact_duplicate_groups(spark, str(corpus_dir))
    groups.explain()
    scans = re.findall(r"FileScan parquet \S*boxsift_.*", capsys.readouterr().out)
    assert scans and all(
        "Bucketed: true" in scan and "text#" not in scan for scan in scans
    )
    assert_same_table(groups, run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, corpus_dir))


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    content = when(col("id") % 100 == 0, col("id") % 5000).otherwise(col("id"))
    columns = {"row": col("id"), "sender": col("id") % 7, "hash": xxhash64(content)}
    bitmaps = build_candidate_bitmaps(
        spark.range(10_000).withColumns(columns), false_alarm_bits=10
    ).collect()
    bit_arrays = (
        np.unpackbits(np.array(row.suspects, "<i8").view(np.uint8), bitorder="little")
        for row in bitmaps
    )
    candidates = {index for bits in bit_arrays for index in np.flatnonzero(bits)}
    assert candidates >= set(range(0, 10_000, 100)) and len(candidates) < 130
