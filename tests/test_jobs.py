"""Tests for the output that batch jobs persist, including after reruns and crashes."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boxsift.operators.cleaners import StationaryCleaner, VanishingCleaner
from boxsift.operators.literal import LiteralStationaryCleaner
from boxsift.plans import overrides, resuming, validation
from boxsift.plans.exploration import explore
from boxsift.queries import upkeep_sql
from boxsift.sources.runs import RunLog
from boxsift.sources.store import CleaningOutput, RecordingStore
from boxsift.sources.tables import Tables
from tests.support import (
    Box,
    assert_same_rows,
    assert_same_table,
    make_boxes,
    boxes_to_df,
    boxes_to_table,
    to_tuples,
    run_sql,
)

VERDICT_COLUMNS = ("source", "frame", "is_removed")


def list_recording_partitions(table_dir: Path) -> set[str]:
    return {
        path.parent.name.removeprefix("boxsift_recording=")
        for path in table_dir.glob("*/*.parquet")
    }


def read_raw_verdicts(output: CleaningOutput) -> list[tuple]:
    """Read verdicts directly from the Parquet files, as an external reader would."""
    return [
        (*row, is_removed)
        for table_name, is_removed in (("cleaned", False), ("removed", True))
        for file in Path(output.log.location(table_name)).rglob("*.parquet")
        for row in to_tuples(pq.read_table(file, columns=["source", "frame"]))
    ]


@pytest.fixture
def output(spark, tmp_path):
    return CleaningOutput(
        spark, str(tmp_path / "out"), str(tmp_path / "kept"), str(tmp_path / "gone")
    )


@pytest.mark.parametrize(
    "unwritten", ["removed", None], ids=["between the folders", "before the manifest"]
)
def test_job_resumes_after_crash(spark, monkeypatch, output, unwritten):
    boxes = [box for name in "abcdef" for box in make_boxes([0, 20, 99], source=name)]
    job_args = (boxes_to_df(spark, boxes), output, VanishingCleaner(), 2)
    original_overwrite = RecordingStore._overwrite

    def write_and_crash(store, part):
        if store.is_new() or part.table != unwritten:
            original_overwrite(store, part)
        if not store.is_new():
            raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(RecordingStore, "_overwrite", write_and_crash)
        resuming.clean_in_batches(*job_args)
    committed = {row.source for row in output.history().collect()}
    assert {row.source for row in output.boxes().collect()} == committed < set("abcdef")

    assert [resuming.clean_in_batches(*job_args) for _ in range(2)] == [1, 0]
    for actual in (output.boxes().select(*VERDICT_COLUMNS), read_raw_verdicts(output)):
        assert_same_rows(
            actual, [(box.source, box.frame, box.frame < 99) for box in boxes]
        )
    assert_same_rows(
        resuming.read_progress(output),
        [(name, "ok", 1, 2, 1 if name in committed else 2) for name in "abcdef"],
    )


def test_concurrent_writers_cannot_commit_same_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), log.new_run(1), log.new_run(1):
        pass


def test_validation_routes_every_row_to_valid_or_quarantine(spark, tmp_path):
    store = RecordingStore(spark, str(tmp_path))
    invalid_boxes = {
        "non_finite": Box(x=math.nan, y=None),
        "bad_frame": Box(frame=-1, width=0),
        "off_image": Box(x=-40),
    }
    validation.validate_boxes(
        boxes_to_df(spark, [Box(), Box(), *invalid_boxes.values()]), store
    )
    assert_same_rows(store.read("valid"), [Box(), Box()])
    assert_same_rows(
        store.read("quarantine"),
        [(*box, reason) for reason, box in invalid_boxes.items()],
    )


def test_review_merge_is_independent_of_batching(spark, tmp_path, awkward_dir):
    tables = Tables(spark, str(awkward_dir))
    store = RecordingStore(spark, str(tmp_path))
    overrides.write_verdicts(tables.detections, store, StationaryCleaner())
    unmatched = set()
    for batch_filter in ("review_id % 2 = 0", "review_id % 2 = 1 or review_id % 3 = 0"):
        unmatched |= {
            row.source
            for row in overrides.merge_reviews(
                tables.box_reviews.filter(batch_filter), store
            ).collect()
        }
    assert unmatched == {"gone", "nan", "infinite", "far"}
    assert_same_table(
        overrides.read_current_verdicts(store),
        run_sql(upkeep_sql.MERGE_REVIEW_OVERRIDES, awkward_dir),
    )


def test_explore_filters_files_by_pattern_and_skips_views_with_missing_columns(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name in ("day 1+a%", "night"):
        pq.write_table(
            boxes_to_table(make_boxes(range(7))).select(["frame", "x", "y"]),
            tmp_path / "in" / f"{name}.parquet",
        )
    result = explore(
        spark, str(tmp_path / "in"), str(tmp_path / "views"), pattern="day*"
    )
    assert (result.n_rows, result.n_columns) == (7, 4)
    assert [(row.source, row.frame) for row in result.preview] == [
        ("day 1+a%", frame) for frame in range(5)
    ]
    assert result.numeric.dtypes == [
        ("frame", "double"),
        ("x", "double"),
        ("y", "double"),
    ]
    assert to_tuples(result.views["density"].select("n")) == [(7,)]
    assert result.skipped == {"rectangles": "missing columns: width, height"}
