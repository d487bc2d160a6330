"""Incremental streak tracking, and the bans, alerts and box classifications derived from it.

Each job's state is the runs table (see `boxsift.operators.streaks`): about one row per streak, with
aggregates that new boxes merge into. A batch recomputes only the streaks within the lookback window of
its boxes, and one summary row per cell covers the earlier history. A late-arriving box can therefore
extend a streak or merge two streaks without rereading any earlier box.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    flatten,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    when,
)

from boxsift.functions.geometry import Grid, has_cell
from boxsift.functions.measures import MEAN_CENTER
from boxsift.functions.numeric import null_as_false, shift_frame
from boxsift.operators.cleaners import (
    CompositeCleaner,
    StaticCellCleaner,
    VanishingCleaner,
)
from boxsift.operators.joins import union_all
from boxsift.operators.streaks import StreakFinder, StreakIndex
from boxsift.schema import CELL_KEY
from boxsift.streaming.live_tables import Batch, LiveTables, TableSpec
from boxsift.workspace import materialize

RUNS = TableSpec("runs", key=(*CELL_KEY, "start_frame"), time="end_frame")
FLAGGED_RUNS = TableSpec(
    "flagged_runs", key=(*CELL_KEY, "start_frame"), time="streak_end"
)
CELLS = TableSpec("cells", key=CELL_KEY)
STREAKS = TableSpec("streaks", key=(*CELL_KEY, "start_frame"), time="end_frame")
BANNED_CELLS = TableSpec("banned_cells", key=CELL_KEY)
HOTSPOT_ALERTS = TableSpec("hotspot_alerts", key=CELL_KEY)
CLASSIFIED_BOXES = TableSpec(
    "judged_boxes", key=("source", "batch_no", "row_no"), time="frame"
)
QUARANTINE = TableSpec("quarantine")

CELL_SUMMARY_TYPES = {
    "last_frame": "bigint",
    "has_null_frames": "boolean",
    "n_flagged": "bigint",
    "starts": "array<bigint>",
}


@dataclass(frozen=True)
class _StreakUpdate:
    """Streak state of the affected cells before and after a batch.

    Each cell summary holds the number of streaks flagged by the rule (`n_flagged`) and the `starts` of the first few.
    """

    old_runs: DataFrame
    streaks: StreakIndex
    old_cells: DataFrame
    cells: DataFrame


def track_streaks(batch: Batch, grid: Grid = Grid(), max_gap: int = 20) -> None:
    """Maintain a table with one row per streak, including open streaks."""
    finder = StreakFinder(max_gap, MEAN_CENTER)
    slots = finder.slots(grid.place(batch.rows.filter(isnotnull("frame"))))

    def summarize(runs: DataFrame) -> DataFrame:
        streaks = finder.stitch(runs).withColumnRenamed("n_boxes", "frame_count")
        return streaks.select(
            *CELL_KEY, "start_frame", "end_frame", "frame_count", "avg_x", "avg_y"
        )

    lookback_bounds = slots.select(
        *CELL_KEY, shift_frame("start_frame", -max_gap).alias("since")
    )
    old_streaks = batch.stored(STREAKS, summarize(finder.runs(slots)), lookback_bounds)
    old_runs = batch.stored(
        RUNS, slots, lookback_bounds.union(old_streaks.select(*CELL_KEY, "start_frame"))
    )
    runs = materialize(finder.runs(slots.union(old_runs)))
    batch.replace(RUNS, old_runs, runs.select(*slots.columns))
    batch.replace(STREAKS, old_streaks, summarize(runs))


def ban_static_cells(
    batch: Batch, rule: StaticCellCleaner = StaticCellCleaner()
) -> None:
    """Maintain the banned cells table. New boxes can trigger a ban, or lift one by changing a streak's spread."""

    def select_bans(cells: DataFrame) -> DataFrame:
        ban_columns = col("n_flagged").alias("n_static"), get("starts", 0).alias(
            "first_frame"
        )
        return cells.filter("n_flagged > 0").select(*CELL_KEY, *ban_columns)

    update = _update_streaks(
        batch,
        rule.grid.place(batch.rows),
        rule.finder,
        rule.is_static(),
        rule.max_gap,
        n_starts=1,
    )
    batch.replace(
        BANNED_CELLS, select_bans(update.old_cells), select_bans(update.cells)
    )


def alert_on_hotspots(
    batch: Batch, rule: CompositeCleaner = CompositeCleaner()
) -> None:
    """Maintain one alert per hotspot cell, retracting it if late-arriving boxes merge enough of its streaks."""

    def select_alerts(cells: DataFrame) -> DataFrame:
        alert_frame = get("starts", rule.max_recurrence).alias("alert_frame")
        return cells.select(
            *CELL_KEY, alert_frame, col("n_flagged").alias("recurrence_count")
        ).filter(rule.is_hotspot())

    gridded_boxes = rule.grid.place(batch.rows)
    finder = StreakFinder(rule.max_gap)
    update = _update_streaks(
        batch,
        gridded_boxes,
        finder,
        lit(True),
        rule.max_gap,
        n_starts=rule.max_recurrence + 1,
    )
    batch.replace(
        HOTSPOT_ALERTS, select_alerts(update.old_cells), select_alerts(update.cells)
    )


def judge_vanishing(batch: Batch, rule: VanishingCleaner = VanishingCleaner()) -> None:
    """Upsert every box with its current `is_removed` flag, and quarantine boxes without a cell.

    Each run stores its flag, so existing boxes are read and rewritten only where that flag has changed.
    """
    gridded_boxes = batch.rows.withColumns(rule.grid.numbers())
    batch.upsert(QUARANTINE, gridded_boxes.filter(~has_cell()).drop("gx", "gy"))
    valid_boxes = gridded_boxes.filter(has_cell())
    update = _update_streaks(
        batch,
        valid_boxes,
        rule.finder,
        rule.is_vanishing(),
        max(rule.max_gap, rule.lookahead),
        n_starts=0,
    )
    removal_flags = update.streaks.select(col("is_flagged").alias("is_removed"))

    def find_changed_rows(
        df: DataFrame, flag_column: str, frame_column: str
    ) -> DataFrame:
        reclassified = removal_flags.attach(
            df.withColumnRenamed(flag_column, "_was_removed"), frame=frame_column
        )
        return reclassified.filter(col("is_removed") != col("_was_removed")).drop(
            "_was_removed"
        )

    id_columns = {
        "batch_no": lit(batch.run.number),
        "row_no": monotonically_increasing_id(),
    }
    new_boxes = materialize(removal_flags.attach(valid_boxes).withColumns(id_columns))
    changed_runs = find_changed_rows(
        update.old_runs, "is_flagged", "start_frame"
    ).withColumnRenamed("start_frame", "since")
    changed_boxes = find_changed_rows(
        batch.stored(
            CLASSIFIED_BOXES, new_boxes, changed_runs.select(*CELL_KEY, "since")
        ),
        "is_removed",
        "frame",
    )
    batch.upsert(CLASSIFIED_BOXES, new_boxes.unionByName(changed_boxes))


def judged_boxes(tables: LiveTables) -> DataFrame:
    """Return the boxes stored by `judge_vanishing`, with their current `is_removed` flag."""
    return tables.read(CLASSIFIED_BOXES).drop("gx", "gy", "batch_no", "row_no")


def _update_streaks(
    batch: Batch,
    gridded_boxes: DataFrame,
    finder: StreakFinder,
    is_flagged: Column,
    reach: int,
    n_starts: int,
) -> _StreakUpdate:
    """Merge new boxes into their cells' streaks that end no earlier than `reach` frames before them.

    Boxes with a null frame belong to the last streak, so a cell that has any also recomputes that streak.
    """
    slots = materialize(finder.slots(gridded_boxes))
    old_cells = batch.stored(
        CELLS,
        _with_null_columns(slots.select(*CELL_KEY), CELL_SUMMARY_TYPES),
        slots.select(*CELL_KEY),
    )
    cell_frames = union_all(
        [
            old_cells,
            slots.select(
                *CELL_KEY, "start_frame", isnull("start_frame").alias("has_null_frames")
            ),
        ]
    )
    last_streak_end = when(bool_or("has_null_frames"), F.max("last_frame"))
    since = least(shift_frame(F.min("start_frame"), -reach), last_streak_end)
    runs_template = _with_null_columns(
        slots, {"streak_end": "bigint", "is_flagged": "boolean"}
    )
    old_runs = batch.stored(
        FLAGGED_RUNS,
        runs_template,
        cell_frames.groupBy(*CELL_KEY).agg(since.alias("since")),
    )

    runs = materialize(finder.runs(slots.union(old_runs.select(*slots.columns))))
    streak_columns = col("end_frame").alias("streak_end"), is_flagged.alias(
        "is_flagged"
    )
    streaks = finder.index(
        finder.stitch(runs), *streak_columns, "has_null_frames", slots=slots
    )
    batch.replace(
        FLAGGED_RUNS,
        old_runs,
        streaks.attach(runs, frame="start_frame").select(*old_runs.columns),
    )
    cells = materialize(
        _update_cell_summaries(old_cells, old_runs, streaks.streaks(), n_starts)
    )
    batch.upsert(CELLS, cells)
    return _StreakUpdate(old_runs, streaks, old_cells, cells)


def _update_cell_summaries(
    old_cells: DataFrame, old_runs: DataFrame, streaks: DataFrame, n_starts: int
) -> DataFrame:
    """Update the stored summaries by subtracting the recomputed streaks' old values and adding their new ones."""
    retractions = old_runs.groupBy(*CELL_KEY, "streak_end").agg(
        (-bool_or("is_flagged").cast("long")).alias("n_flagged"),
        F.min("start_frame").alias("reopened_from"),
    )
    flagged_count = col("is_flagged").cast("long").alias("n_flagged")
    additions = streaks.select(
        *CELL_KEY,
        col("streak_end").alias("last_frame"),
        "has_null_frames",
        flagged_count
    )
    rank = row_number().over(Window.partitionBy(*CELL_KEY).orderBy("start_frame"))
    ranked_starts = streaks.filter("is_flagged").select(
        *CELL_KEY, "start_frame", rank.alias("place")
    )
    unchanged_starts = F.filter(
        flatten("starts"), lambda start: ~null_as_false(start >= col("reopened_from"))
    )
    return (
        union_all(
            [
                old_cells,
                retractions,
                additions,
                ranked_starts.filter(col("place") <= n_starts),
            ]
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.max("last_frame").alias("last_frame"),
            bool_or("has_null_frames").alias("has_null_frames"),
            F.sum("n_flagged").alias("n_flagged"),
            collect_list("starts").alias("starts"),
            F.min("reopened_from").alias("reopened_from"),
            sort_array(collect_list("start_frame")).alias("new_starts"),
        )
        .withColumn(
            "starts", F.slice(concat(unchanged_starts, "new_starts"), 1, n_starts)
        )
        .select(*CELL_KEY, *CELL_SUMMARY_TYPES)
    )


def _with_null_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in column_types.items()}
    )
