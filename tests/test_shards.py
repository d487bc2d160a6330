"""Check that boxes are shuffled only once when the decision table is too large to broadcast."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from boxsift.functions.geometry import Region
from boxsift.learning.false_detections import fit_false_detection_model
from boxsift.operators import cleaners, joins, literal, shards, streaks
from boxsift.plans import overrides, publishing
from boxsift.reports import streak_tables, tuning
from boxsift.session import setting
from boxsift.sources.store import CleaningOutput, RecordingStore
from tests.support import (
    ARRIVAL_TIME,
    assert_same_rows,
    make_boxes,
    boxes_to_df,
    get_formatted_plan,
)

SHARD_BOUNDARY = 2**shards.STRETCH_BITS
# A stationary and a moving object that cross shard boundaries, an isolated box, and a clip with two short streaks.
STATIONARY_BOXES = make_boxes(
    [*range(3 * SHARD_BOUNDARY - 15, 3 * SHARD_BOUNDARY + 15), None], source="long"
)
MOVING_BOXES = make_boxes([SHARD_BOUNDARY - 1], source="long", x=1300) + make_boxes(
    [SHARD_BOUNDARY], source="long", x=1350
)
SAMPLE_BOXES = (
    STATIONARY_BOXES
    + MOVING_BOXES
    + make_boxes([-5], source="long", x=1500)
    + make_boxes([0, 4, 5 * SHARD_BOUNDARY, 5 * SHARD_BOUNDARY + 4])
)


@pytest.fixture
def boxes(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_BOXES_PER_CLIP", 10)
    monkeypatch.setattr(shards, "BOXES_PER_SHARD", 10)
    with setting(spark, joins.BROADCAST_BYTES_SETTING, 0):
        yield boxes_to_df(spark, SAMPLE_BOXES)


@pytest.fixture
def n_shuffles_of(monkeypatch):
    """Return a function that counts the shuffles containing a column across all Parquet writes so far."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return lambda column: count_shuffles("\n".join(plans), column)


def count_shuffles(plan: str, column: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def get_compression_codecs(df) -> set[str]:
    footers = map(pq.read_metadata, df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_removed_frames(output: CleaningOutput):
    assert output.boxes().count() == len(SAMPLE_BOXES)
    return output.removed().select("source", "frame")


def test_four_grids_share_one_shuffle(boxes):
    counts = tuning.grid_shift_sensitivity(boxes)
    assert count_shuffles(get_formatted_plan(counts), "x") == 1
    assert_same_rows(counts, [("long", 34, 31, 31, 31), ("clip", 4, 0, 0, 0)])


def test_gaps_and_streak_ids_share_one_shuffle(boxes):
    result = streak_tables.assign_streaks(boxes)
    assert count_shuffles(get_formatted_plan(result), "box_index") == 1
    expected = [(0, 0), (4, 0), (5 * SHARD_BOUNDARY - 4, 1), (4, 1)]
    assert_same_rows(
        result.filter("source = 'clip'").select("diff", "streak_id"), expected
    )


def test_write_and_merge_each_shuffle_full_rows_once(
    spark, tmp_path, boxes, n_shuffles_of
):
    review_columns = {
        "is_real": lit(True),
        "reviewed_at": lit(ARRIVAL_TIME),
        "review_id": col("frame"),
    }
    reviews = (
        boxes.filter(col("frame") == 3 * SHARD_BOUNDARY)
        .select("source", "frame", "box_index")
        .withColumns(review_columns)
    )
    overrides.write_verdicts(
        boxes,
        store := RecordingStore(spark, str(tmp_path)),
        cleaners.StationaryCleaner(),
    )
    assert overrides.merge_reviews(reviews, store).isEmpty()
    assert (
        overrides.read_current_verdicts(store).filter("is_removed").count()
        == len(STATIONARY_BOXES) - 1
    )
    assert n_shuffles_of("received_at") == 2


def test_streak_features_are_joined_once_for_training_and_scoring(
    tmp_path, boxes, n_shuffles_of
):
    review_columns = {
        "is_real": lit(True),
        "reviewed_at": lit(ARRIVAL_TIME),
        "review_id": col("frame"),
    }
    reviews = (
        boxes.filter("frame = 4")
        .select("source", "frame", "box_index")
        .withColumns(review_columns)
    )
    fit_false_detection_model(boxes, reviews, str(tmp_path)).write.parquet(
        str(tmp_path / "scores")
    )
    assert n_shuffles_of("_start") == 1


def test_first_streak_ids_are_assigned_without_an_index_entry(boxes, monkeypatch):
    captured_spans = []
    original_attach = streaks.StreakIndex.attach

    def attach_spy(index, *args):
        captured_spans.append(index.spans)
        return original_attach(index, *args)

    monkeypatch.setattr(streaks.StreakIndex, "attach", attach_spy)
    marked = literal.LiteralStationaryCleaner().mark(boxes)
    assert_same_rows(marked.groupBy("streak_id").count(), [(0, 36), (1, 2)])
    assert_same_rows(captured_spans[0].select("source", "streak_id"), [("clip", 1)])


def test_neighbor_search_shuffles_streaks_and_centers_once_without_box_sizes(boxes):
    cleaner = cleaners.CompositeCleaner()
    noise = cleaner.judge(
        cleaner.streaks(boxes), shards.compute_recording_stats(boxes).label(boxes)
    )
    assert [
        count_shuffles(get_formatted_plan(noise), name)
        for name in ("start_frame", "center_x", "width")
    ] == [1, 1, 0]
    assert_same_rows(noise, cleaner.judge(cleaner.streaks(boxes), boxes))


def test_per_cleaner_decisions_do_not_shuffle_geometry_columns(boxes):
    rules = [
        cleaners.StaticCellCleaner(region=Region(right=1400)),
        cleaners.VanishingCleaner(grid_size=7),
    ]
    decisions = cleaners.get_decisions_per_cleaner(boxes, rules)
    assert [
        count_shuffles(get_formatted_plan(decisions), name)
        for name in ("frame", "x", "width")
    ] == [1, 0, 0]
    expected = (
        [("long", 1, 1)] * 31
        + [("long", 0, 0)] * 2
        + [("long", 1, 0)]
        + [("clip", 0, 0)] * 4
    )
    assert_same_rows(decisions, expected)


def test_materialized_boxes_use_zstd_compression(boxes):
    staged = publishing.materialize_boxes(boxes)
    assert get_compression_codecs(staged) == {"ZSTD"}
    assert_same_rows(staged, SAMPLE_BOXES)
