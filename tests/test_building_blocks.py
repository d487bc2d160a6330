"""Tests for joins, order statistics, naming helpers and scratch tables."""

from itertools import accumulate
from pathlib import Path
from random import Random
from statistics import median
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import array_repeat, col, struct, when

from boxsift.functions.names import folder_name, matches_glob
from boxsift.operators.joins import BROADCAST_BYTES_SETTING, lookup
from boxsift.operators.ordered import with_preceding_max, median_of_fractions
from boxsift.session import default_setting
from boxsift.workspace import materialize, scratch_scope
from tests.support import assert_same_rows, to_tuples


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def skewed_join_inputs(spark):
    skewed_df = spark.range(0, 900, numPartitions=6).select(
        when(col("id") % 10 > 0, 1).when(col("id") > 0, col("id")).alias("key")
    )
    return skewed_df, spark.createDataFrame(
        [(key, f"value {key}") for key in (None, 1, 10, 20, 30, 40)],
        "key int, value string",
    )


def key_sizes(spark):
    return spark.createDataFrame(
        [(1, 400), (1, 410), (10, 1)], "key long, n_boxes long"
    )


def test_lookup_does_not_broadcast_table_with_few_wide_rows(spark, capsys):
    skewed_df, lookup_df = skewed_join_inputs(spark)
    with default_setting(spark, BROADCAST_BYTES_SETTING, 1000):
        assert "Broadcast" in capture_plan(
            lookup(skewed_df, lookup_df, ["key"]), capsys
        )
        wide_df = lookup_df.withColumn("value", struct(array_repeat("value", 20)))
        assert "Broadcast" not in capture_plan(
            lookup(skewed_df, wide_df, ["key"]), capsys
        )


def test_lookup_broadcasts_small_table(spark, capsys):
    assert "BroadcastHashJoin" in capture_plan(
        lookup(*skewed_join_inputs(spark), ["key"]), capsys
    )


def test_preceding_max_propagates_across_blocks(spark):
    rng = Random(0)
    rows, expected = [], []
    for key in ("a", None):
        positions = sorted(rng.sample(range(-100, 100), 60))
        values = [
            position + rng.randrange(30) if rng.random() < 0.3 else None
            for position in positions
        ]
        running_max = accumulate(
            values, lambda acc, x: max({acc, x} - {None}, default=None)
        )
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected += [
            (key, *triple) for triple in zip(positions, values, [None, *running_max])
        ]
    df = spark.createDataFrame(rows, "key string, position long, value long")
    assert_same_rows(
        with_preceding_max(
            df, ["key"], col("position"), {"top": col("value")}, block_width=7
        ),
        expected,
    )


def test_medians_are_exact(spark):
    rng = Random(0)
    groups = {
        size: [
            rng.choice((0.0, 0.5, 0.5 + 1e-9, 1.0, rng.random())) for _ in range(size)
        ]
        for size in range(1, 30)
    }
    df = spark.createDataFrame(
        [(size, fraction) for size in groups for fraction in groups[size]],
        "key int, share double",
    )
    assert_same_rows(
        median_of_fractions(df, ["key"], "share", "median"),
        [(n, n, median(groups[n])) for n in groups],
    )


def test_glob_treats_only_asterisk_as_wildcard(spark):
    names = spark.createDataFrame(
        list(zip(["a_1%", "ax1%", "a_1x", "a_\n1%", "A_1%", "a_1%\\"])), "source string"
    )
    assert_same_rows(
        names.filter(matches_glob("source", "a_*1%")), [("a_1%",), ("a_\n1%",)]
    )
    assert_same_rows(names.filter(matches_glob("source", "*\\")), [("a_1%\\",)])


def test_folder_names_are_short_path_safe_and_unique(spark):
    sources = [
        "clip_a-1",
        "Clip_a-1",
        "a b",
        "a/b",
        "a_b",
        "..",
        "",
        "%" * 150,
        "é" * 300,
    ]
    names = spark.createDataFrame(list(zip(sources)), "source string")
    folders = dict(to_tuples(names.withColumn("folder", folder_name(col("source")))))
    assert folders["clip_a-1"] == "clip_a-1"
    assert len({name.lower() for name in folders.values()}) == len(sources)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 200
        for name in folders.values()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
