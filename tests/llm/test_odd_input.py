"""Test how all operators and stages handle nulls, duplicate rows, empty DataFrames and column name conflicts."""

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from boxsift.llm import byte_bpe, queries
from boxsift.llm.boilerplate import remove_boilerplate
from boxsift.llm.exact_duplicates import exact_duplicates
from boxsift.llm.language import LanguageModel
from boxsift.llm.near_duplicates import NearDuplicates
from boxsift.llm.personal_data import find_personal_data
from boxsift.llm.quality import QualityModel
from boxsift.llm.spot_signatures import SpotSignatures, fingerprint_classes
from boxsift.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, load_tokenizer
from tests.support import assert_same_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, "A row, twice.", "en", "site")] * 2,
    (None, "A row without an id.", "en"),
    (),
]
CONFLICTING_COLUMNS = "line place site label lot grade row hash digest sender bucket hood size count score spans ids kept".split()


def graded(docs):
    ratings = docs.select("doc_id", (col("doc_id") % 3).alias("grade"))
    return QualityModel.fit(docs, ratings).score(docs, min_grade=1)


def round_trip(docs):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    return byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer)


# Operators that add columns, each paired with the subset of `CONFLICTING_COLUMNS` it overwrites.
ANNOTATORS = {
    "bpe": (round_trip, {"ids"}),
    "boilerplate": (remove_boilerplate, set()),
    "personal data": (find_personal_data, {"spans"}),
    "token counts": (
        lambda docs: count_tokens(docs, load_tokenizer("byte_bpe_50k.json")),
        set(),
    ),
    "quality": (graded, {"kept"}),
    "language": (lambda docs: LanguageModel.fit(docs).identify(docs), {"score"}),
    "fingerprints": (SpotSignatures().fingerprint, set()),
}
SUMMARIZERS = {
    "packing": queries.training_sequences,
    "exact duplicates": exact_duplicates,
    "near duplicates": NearDuplicates().classes,
    "fingerprint classes": lambda docs: fingerprint_classes(docs, SpotSignatures()),
}
STAGES = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = {name: lit(name) for name in (*CONFLICTING_COLUMNS, "a.b `c`")}
    # Deliberately inject invalid UTF-8 into one document.
    text = when(col("doc_id") == 4, lit(b"one \xff").cast("string")).otherwise(
        col("text")
    )
    return documents(spark, ROWS).withColumns({"text": text, **extra_columns})


@pytest.fixture(scope="module")
def results(spark, odd_docs, run_cases_together):
    """Map each test case to its results on edge-case and empty input, with the `text` column dropped."""

    def run_case(name):
        stage = STAGES.get(name)
        operator = SUMMARIZERS.get(name) or (
            ANNOTATORS[name][0] if not stage else lambda docs: stage(spark, docs, "")
        )
        return [
            operator(docs).drop("text").toArrow()
            for docs in (odd_docs, odd_docs.limit(0))
        ]

    tests = (
        test_every_row_and_column_stays,
        test_every_document_is_reported,
        test_a_stage_changes_no_other_column,
    )
    return {
        name: result
        for test in tests
        for name, result in run_cases_together(test, "name", run_case).items()
    }


@pytest.mark.parametrize("name", ANNOTATORS)
def test_every_row_and_column_stays(results, odd_docs, name):
    result, empty_result = results[name].result()
    expected = odd_docs.drop("text", *ANNOTATORS[name][1]).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    first_row, duplicate_row = (
        row for row in result.to_pylist() if row["doc_id"] == 50
    )
    assert first_row == duplicate_row and all(
        first_row[column] != column for column in ANNOTATORS[name][1]
    )
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)


@pytest.mark.parametrize("name", SUMMARIZERS)
def test_every_document_is_reported(results, name):
    result, empty_result = results[name].result()
    assert set(result["doc_id"].drop_null().to_pylist()) == {
        *range(len(EDGE_CASE_TEXTS)),
        50,
    }
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)


@pytest.mark.parametrize("name", STAGES)
def test_a_stage_changes_no_other_column(results, odd_docs, name):
    result, empty_result = results[name].result()
    assert (
        result.column_names
        == empty_result.column_names
        == odd_docs.drop("text").columns
        and len(empty_result) == 0
    )
    assert all(
        set(result[column].to_pylist()) == {column} for column in CONFLICTING_COLUMNS
    )
