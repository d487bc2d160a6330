"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

ARRIVAL_TIME = datetime(2026, 1, 1, tzinfo=UTC)
TABLE_NAMES = ("detections", "redetections", "recordings", "cameras", "box_reviews")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
BOX_SCHEMA = pa.schema(
    {"source": pa.string(), "frame": pa.int64(), "box_index": pa.int64()}
    | dict.fromkeys(("x", "y", "width", "height", "confidence"), pa.float64())
    | {"received_at": TIMESTAMP_TYPE}
)


class Box(NamedTuple):
    """A row of the detections table. The default box lies inside every cleaner's region of interest."""

    source: str = "clip"
    frame: int | None = 0
    box_index: int | None = 0
    x: float | None = 1100.0
    y: float | None = 1100.0
    width: float | None = 40.0
    height: float | None = 40.0
    confidence: float | None = 0.5
    received_at: datetime = ARRIVAL_TIME


def make_boxes(frames: Iterable[int | None], **overrides) -> list[Box]:
    """Create one box per frame with the given field overrides."""
    return [Box(frame=frame, **overrides) for frame in frames]


def boxes_to_table(boxes: Iterable[Box]) -> pa.Table:
    return pa.Table.from_pylist([box._asdict() for box in boxes], BOX_SCHEMA)


def boxes_to_df(spark: SparkSession, boxes: Iterable[Box]) -> DataFrame:
    return spark.createDataFrame(boxes_to_table(boxes))


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting its scan count so far (rows read / total rows)."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def get_formatted_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output directly, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_boxes(path: str | Path) -> list[Box]:
    return [Box(**row) for row in pq.read_table(path).to_pylist()]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB SQL statement with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(map(tuple, result))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and types match, then compare rows with `assert_same_rows`."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"got {_get_column_types(table)}, expected {_get_column_types(expected)}"
    assert_same_rows(table, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2,)
        return 1, float(f"{value:.9e}") if isinstance(value, float) else value

    return tuple(map(value_sort_key, row))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
