"""Sessionize boxes into streaks: maximal sequences in a cell whose consecutive frames are at most `max_gap` apart.

A smudge on the lens can skew a large share of all boxes into one cell, so a cell's boxes are never
sorted together. Boxes within a **slot** of ``max_gap + 1`` frames always belong to the same streak, so
they are first reduced to one row per slot, using partial aggregation before the shuffle.

In a clip, each cell has few slots and a single window merges them. A recording that spans weeks is split
into blocks of `SLOTS_PER_BLOCK` slots, and each block's slots are merged into **runs**. Only the first and
last run of a block can cross a block boundary, so only those two go through a window over the whole cell.

Boxes with a null frame belong to their cell's last streak.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_add,
    try_multiply,
    when,
)

from boxsift.functions.measures import Measure
from boxsift.functions.numeric import floor_div, frames_between, null_as_false
from boxsift.operators.joins import (
    exclude_recordings,
    lookup,
    filter_recordings,
    union_all,
)
from boxsift.operators.shards import RecordingStats
from boxsift.schema import CELL_KEY
from boxsift.workspace import materialize

MAX_SLOTS_PER_WINDOW = 100_000
MAX_LONG_RECORDINGS = 1000
SLOTS_PER_BLOCK = 1024
SLOTS_PER_SPAN = 32


@dataclass(frozen=True)
class StreakFinder:
    """Finds streaks in a DataFrame that has the `keys` columns and a `frame` column.

    `max_gap` may be an expression over the keys, which allows a different gap per camera.
    """

    max_gap: Column | int = 20
    measures: Sequence[Measure] = ()
    keys: Sequence[str] = CELL_KEY

    def find(self, boxes: DataFrame) -> DataFrame:
        """Return one row per streak.

        In addition to the keys and measures, each row has `streak_id` (zero-based within the cell), `start_frame`,
        `end_frame`, `duration`, `n_boxes`, `previous_streak_end` and `next_streak_start` (within the
        cell), `recurrence_count` (the number of streaks in the cell) and `has_null_frames`.
        """
        return self._streaks_of(
            boxes, self.slots, self._long_recordings(boxes, "frame")
        )

    def find_by_recording(
        self,
        boxes: DataFrame,
        stats: RecordingStats,
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the same streaks as `find`, plus the materialized slots of the large recordings, if any.

        Clips are repartitioned by `source`, so neither their slots nor their streaks need another shuffle.
        `expand` is applied to the boxes after that repartitioning.
        """
        streak_dfs, slots = [], None
        if stats.has_large:
            large_recording_boxes = (
                filter_recordings(boxes, stats.large()) if stats.has_clips else boxes
            )
            slots = materialize(self.slots(expand(large_recording_boxes)))
            streak_dfs.append(self.merge(slots))
        if stats.has_clips:
            clip_boxes = (
                exclude_recordings(boxes, stats.large()) if stats.has_large else boxes
            )
            repartitioned = clip_boxes.repartition(stats.n_shards, "source")
            streak_dfs.append(
                self._with_values(self._merge(self.slots(expand(repartitioned))))
            )
        return union_all(streak_dfs), slots

    def merge(self, slots: DataFrame) -> DataFrame:
        """Like `find`, but starts from the materialized output of `slots` to avoid rereading the boxes."""
        return self._streaks_of(
            slots, lambda df: df, self._long_recordings(slots, "start_frame")
        )

    def slots(self, boxes: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate boxes to one row per cell and slot, plus one row for each cell's null frames."""
        slot = self._bucket(col("frame"), 1).alias("slot")
        base_aggs = [
            F.min("frame").alias("start_frame"),
            F.max("frame").alias("end_frame"),
            count("*").alias("n_boxes"),
        ]
        measure_aggs = [agg for measure in self.measures for agg in measure.of_rows()]
        return (
            boxes.groupBy(*self.keys, slot)
            .agg(*base_aggs, *measure_aggs, *aggregates)
            .drop("slot")
        )

    def runs(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals within each block. The input may include existing runs, which may overlap other intervals."""
        with_block = intervals.withColumn(
            "block", self._bucket(col("start_frame"), SLOTS_PER_BLOCK)
        )
        return (
            self._merge(with_block, ["block"])
            .withColumnRenamed("streak_id", "place")
            .drop("recurrence_count")
        )

    def stitch(self, runs: DataFrame) -> DataFrame:
        """Merge runs across block boundaries into the streaks described in `find`."""
        # The first and last runs of all blocks share a window partition (null `lane`); inner runs are split by block.
        is_inner = isnotnull("previous_streak_end") & isnotnull("next_streak_start")
        with_lane = runs.withColumn("lane", when(is_inner, col("block")))
        inner_runs_before = when(
            isnull("lane"), greatest(col("place") - 1, lit(0))
        ).otherwise(0)
        streaks = self._merge(
            with_lane, ["lane"], inner_runs_before, F.max("block").alias("block")
        )

        # The first streak to end in a block contains a boundary run, so its ID and count are already cell-wide.
        block_window = self._in_frame_order(["block"]).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbering_exprs = {
            "streak_id": F.first("streak_id").over(block_window)
            + row_number().over(block_window)
            - 1,
            "recurrence_count": F.first("recurrence_count").over(block_window),
        }
        return self._with_values(
            streaks.withColumns(numbering_exprs).drop("lane", "block")
        )

    def pool(
        self, streaks: DataFrame, group_keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate streaks by `group_keys`, treating each group's boxes as a single streak."""
        return self._with_values(
            streaks.groupBy(*group_keys).agg(*self._totals(), *aggregates)
        )

    def index(
        self, streaks: DataFrame, *columns: Column | str, slots: DataFrame | None = None
    ) -> "StreakIndex":
        """Materialize `columns` of the given streaks as an index that can be joined back to boxes.

        If provided, the materialized `slots` of those boxes are used to choose which join keys to salt.
        """
        first_span, last_span = (
            self._bucket(col(name), SLOTS_PER_SPAN)
            for name in ("start_frame", "end_frame")
        )
        spans = coalesce(sequence(first_span, last_span), array())
        spans = when(
            col("has_null_frames"), array_append(spans, lit(None).cast("long"))
        ).otherwise(spans)
        bounds = [col("start_frame").alias("_start"), col("end_frame").alias("_end")]
        entries = materialize(
            streaks.select(*self.keys, explode(spans).alias("span"), *bounds, *columns),
            compact=True,
        )
        sizes = (
            None
            if slots is None
            else slots.withColumn("span", self.span_of(col("start_frame")))
        )
        return StreakIndex(self, entries, sizes)

    def span_of(self, frame: Column) -> Column:
        """Return the span containing `frame`. Spans are the range-join bins used by `index`."""
        return self._bucket(frame, SLOTS_PER_SPAN)

    def frames_of(
        self, span: Column, start: Column, end: Column
    ) -> tuple[Column, Column]:
        """Clamp the frame range from `start` to `end` to the span. Both bounds are null for a null span."""
        width = self._width(SLOTS_PER_SPAN)
        span_start = try_multiply(span, width)
        first = greatest(start, span_start)
        last = least(end, try_add(span_start, width - 1))
        return when(span.isNotNull(), first), when(span.isNotNull(), last)

    def _long_recordings(self, rows: DataFrame, frame: str) -> list[str]:
        """Return the recordings with enough rows and frames for a cell to exceed `MAX_SLOTS_PER_WINDOW`.

        The list is truncated once it exceeds `MAX_LONG_RECORDINGS`; all recordings are then split into blocks.
        """
        slot = self._bucket(col(frame), 1)
        max_slots = least(count(frame), frames_between(F.min(slot), F.max(slot))).alias(
            "most_slots"
        )
        long_recordings = (
            rows.groupBy("source")
            .agg(max_slots)
            .filter(col("most_slots") > MAX_SLOTS_PER_WINDOW)
        )
        return [row.source for row in long_recordings.take(MAX_LONG_RECORDINGS + 1)]

    def _streaks_of(
        self,
        rows: DataFrame,
        to_slots: Callable[[DataFrame], DataFrame],
        long_recordings: list[str],
    ) -> DataFrame:
        if not long_recordings:
            return self._with_values(self._merge(to_slots(rows)))
        if len(long_recordings) > MAX_LONG_RECORDINGS:
            return self.stitch(self.runs(to_slots(rows)))
        is_long = col("source").isin(long_recordings)
        clip_streaks = self._with_values(self._merge(to_slots(rows.filter(~is_long))))
        return clip_streaks.unionByName(
            self.stitch(self.runs(to_slots(rows.filter(is_long))))
        )

    def _merge(
        self,
        intervals: DataFrame,
        extra_keys: Sequence[str] = (),
        n_skipped: Column | int = 0,
        *aggregates: Column,
    ) -> DataFrame:
        """Merge intervals and assign streak IDs within each cell and `extra_keys` group.

        `n_skipped` counts the streaks directly before an interval that are in another group but still consume IDs.
        """
        window = self._in_frame_order(extra_keys)
        neighbors = {
            "previous_streak_end": F.max("end_frame").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_streak_start": lead("start_frame").over(window),
        }
        overrides = {
            name: coalesce(name, expr)
            for name, expr in neighbors.items()
            if name in intervals.columns
        }
        id_step = (
            null_as_false(
                frames_between("previous_streak_end", "start_frame") > self.max_gap
            ).cast("long")
            + n_skipped
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous_end = F.min("previous_streak_end")
        next_start = F.max("next_streak_start")
        return (
            intervals.withColumns(neighbors | overrides)
            .withColumns(
                {
                    "streak_id": F.sum(id_step).over(window),
                    "last_id": F.sum(id_step).over(full_window),
                }
            )
            .groupBy(*self.keys, *extra_keys, "streak_id")
            .agg(
                *self._totals(),
                when(previous_end < F.min("start_frame"), previous_end).alias(
                    "previous_streak_end"
                ),
                when(next_start > F.max("end_frame"), next_start).alias(
                    "next_streak_start"
                ),
                (F.max("last_id") + 1).alias("recurrence_count"),
                bool_or(isnull("start_frame")).alias("has_null_frames"),
                *aggregates,
            )
        )

    def _bucket(self, frame: Column, n_slots: int) -> Column:
        return floor_div(frame, self._width(n_slots))

    def _width(self, n_slots: int) -> Column:
        return (lit(self.max_gap).cast("long") + 1) * n_slots

    def _in_frame_order(self, extra_keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            asc_nulls_last("start_frame")
        )

    def _totals(self) -> list[Column]:
        return [
            F.min("start_frame").alias("start_frame"),
            F.max("end_frame").alias("end_frame"),
            F.sum("n_boxes").alias("n_boxes"),
            *(agg for measure in self.measures for agg in measure.of_parts()),
        ]

    def _with_values(self, totals: DataFrame) -> DataFrame:
        measure_exprs = {measure.name: measure.value() for measure in self.measures}
        return totals.withColumns(
            {"duration": frames_between("start_frame", "end_frame"), **measure_exprs}
        )


@dataclass(frozen=True)
class StreakIndex:
    """Streak values indexed by cell and frame span, for range joins with boxes.

    Each box is compared only with the streaks in its own cell and span, at most `SLOTS_PER_SPAN` of them.
    The boxes of a long streak are spread across one join key per span.
    """

    finder: StreakFinder
    spans: DataFrame
    sizes: DataFrame | None = None

    def streaks(self) -> DataFrame:
        """Return one row per streak with its keys, `start_frame` and values."""
        first_spans = self.spans.filter(
            col("span").eqNullSafe(self.finder.span_of(col("_start")))
        )
        return first_spans.withColumnRenamed("_start", "start_frame").drop(
            "span", "_end"
        )

    def select(self, *columns: Column | str) -> "StreakIndex":
        """Return an index of the same streaks with `columns` projected from the stored values."""
        return replace(
            self,
            spans=self.spans.select(
                *self.finder.keys, "span", "_start", "_end", *columns
            ),
        )

    def attach(
        self,
        rows: DataFrame,
        key_exprs: Mapping[str, Column] | None = None,
        frame: str = "frame",
        how: str = "left",
    ) -> DataFrame:
        """Join each row to the values of the streak containing it. `key_exprs` supplies join keys that `rows` lacks."""
        frame_col = col(frame)
        keys = (
            {name: col(name) for name in self.finder.keys}
            | dict(key_exprs or {})
            | {"span": self.finder.span_of(frame_col)}
        )
        in_streak = frame_col.isNull() | frame_col.between(col("_start"), col("_end"))
        frames = self.finder.frames_of(col("span"), col("_start"), col("_end"))
        return lookup(rows, self.spans, keys, how, in_streak, self.sizes, frames).drop(
            "_start", "_end"
        )
