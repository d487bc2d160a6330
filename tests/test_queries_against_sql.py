"""Test that every query with a SQL equivalent returns the same rows as its reference SQL statement."""

import importlib

import pytest

from boxsift.cli import discover_queries
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def assert_matches_sql(actual, name, data_dir):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert len(expected) > 0
    assert_same_table(actual, expected)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, run_cases_together):
    return run_cases_together(
        test_on_awkward_rows,
        "name",
        lambda name: QUERIES[name](spark, str(awkward_dir)).toArrow(),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_awkward_rows(awkward_results, awkward_dir, name):
    assert_matches_sql(awkward_results[name].result(), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["cleaner_agreement", "literal_mode_differences", "explore_detections"]
)
def test_on_sample_recordings(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, str(sample_dir)), name, sample_dir)
