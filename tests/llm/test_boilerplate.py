"""Tests for removing boilerplate lines based on the number of distinct sites that contain them."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit

from boxsift.llm import queries, queries_sql
from boxsift.llm.boilerplate import remove_boilerplate
from tests.llm.support import run_sql
from tests.support import assert_same_rows, assert_same_table

PAGES = [
    (1, "Menu\nfirst story\n\nMenu", None, "a"),
    (2, "  Menu\r\nown footer\n", None, "b"),
    (2, "  Menu\r\nown footer\n", None, "b"),
    (2, "own footer\nshared by two", None, "b"),
    (3, "Menu", None, ""),
    (4, "shared by two\n\nown footer", None, None),
    (None, "shared by two\nMenu", None, "a"),
    (5, None, None, "c"),
]


def test_query_matches_sql_and_uses_no_python_udfs(spark, corpus_dir, capsys):
    cleaned = queries.boilerplate_removal(spark, str(corpus_dir))
    expected = run_sql(queries_sql.BOILERPLATE_REMOVAL, corpus_dir)
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_table(cleaned, expected)
    cleaned.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_site_threshold_uses_exact_distinct_count(spark):
    n_sites = explode(lit([50, *range(990, 1010), 3000])).alias("n_sites")
    pages = spark.range(3000).select("id", n_sites).where("id < n_sites")
    docs = pages.select(
        col("id").alias("doc_id"),
        col("n_sites").cast("string").alias("text"),
        "id",
        "n_sites",
    )
    empty_doc_counts = (
        remove_boilerplate(docs, min_sites=1000, site="id")
        .where("text = ''")
        .groupBy("n_sites")
        .count()
    )
    assert_same_rows(empty_doc_counts, [(n, n) for n in (*range(1000, 1010), 3000)])
