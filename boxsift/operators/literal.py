"""Legacy streak cleaners, kept to reproduce the output of the original implementations.

The originals treated `streak_id` as unique within a recording, although it restarts in every cell.
All streaks of a recording with the same ID (a pool) are therefore kept or removed together. Null cell
coordinates are also treated as ordinary values. New code should use `boxsift.operators.cleaners`.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, lit

from boxsift.functions.geometry import has_cell, with_centers
from boxsift.operators.cleaners import (
    OUTSIDE_COUNT,
    POOL_KEYS,
    CompositeCleaner,
    StationaryCleaner,
    VanishingCleaner,
)
from boxsift.operators.gaps import with_frame_gaps
from boxsift.operators.joins import lookup, filter_recordings
from boxsift.operators.shards import frame_bucket
from boxsift.operators.witnesses import PROBE_COLUMNS
from boxsift.workspace import materialize


class DuplicatingPoolCleaner(ABC):
    """Removes every pool (the streaks of a recording that share a `streak_id`) that contains a bad streak.

    `copies` is the number of times the original implementation emitted a box: once per bad streak in its pool.
    """

    weight = "copies"

    @abstractmethod
    def bad_streaks(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return the streaks that cause their pool to be removed."""

    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        bad_pools = (
            self.bad_streaks(streaks, boxes)
            .groupBy(*POOL_KEYS)
            .agg(count("*").alias("copies"))
        )
        return lookup(streaks, materialize(bad_pools), POOL_KEYS, "inner")

    def _sentence(
        self, streaks: DataFrame, slots: DataFrame, boxes: DataFrame
    ) -> tuple[DataFrame, Callable]:
        removed_streaks = self.judge(materialize(streaks), boxes)
        index = self.finder.index(
            removed_streaks, "n_boxes", OUTSIDE_COUNT.name, "copies", slots=slots
        )

        def mark(rows: DataFrame) -> DataFrame:
            joined = index.select("copies").attach(
                rows.drop("copies"), self.grid.cell()
            )
            return joined.withColumns(
                {
                    "is_removed": isnotnull("copies"),
                    "copies": coalesce("copies", lit(1)),
                }
            )

        return index.streaks(), mark


@dataclass(frozen=True)
class LiteralStationaryCleaner(StationaryCleaner):
    """Computes measures per pool, so two distant stationary objects look like a single moving one.

    Also adds `diff`, `is_new_group` and `streak_id` to the boxes.
    """

    name = "clean_stationary_literal"

    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        bad_pools = (
            self.finder.pool(streaks, POOL_KEYS)
            .filter(self.is_stationary())
            .select(*POOL_KEYS)
        )
        return lookup(streaks, materialize(bad_pools), POOL_KEYS, "left_semi")

    def _sentence(
        self, streaks: DataFrame, slots: DataFrame, boxes: DataFrame
    ) -> tuple[DataFrame, Callable]:
        unused_columns = (
            "previous_streak_end",
            "next_streak_start",
            *(measure.name for measure in self.measures),
        )
        streaks = materialize(streaks.drop(*unused_columns), compact=True)
        streak_id_index = self.finder.index(
            streaks.filter("streak_id > 0"), "streak_id", slots=slots
        )
        removed_streaks, mark_removed = super()._sentence(streaks, slots, boxes)
        spans_buckets = frame_bucket(F.min("start_frame")) < frame_bucket(
            F.max("end_frame")
        )
        multi_bucket_boxes = filter_recordings(
            boxes,
            streaks.groupBy("source")
            .agg(spans_buckets.alias("is_spread"))
            .filter("is_spread"),
        )

        def mark(rows: DataFrame) -> DataFrame:
            rows_with_gaps = with_frame_gaps(
                rows.drop("streak_id"), self.grid, self.max_gap, multi_bucket_boxes
            )
            joined = streak_id_index.attach(rows_with_gaps, self.grid.cell())
            return mark_removed(
                joined.withColumn("streak_id", coalesce("streak_id", lit(0)))
            )

        return removed_streaks, mark


@dataclass(frozen=True)
class LiteralVanishingCleaner(DuplicatingPoolCleaner, VanishingCleaner):
    """Removes every pool with a vanishing streak, counting its boxes once per such streak."""

    name = "clean_vanishing_literal"

    def bad_streaks(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        return streaks.filter(self.is_vanishing())


@dataclass(frozen=True)
class LiteralCompositeCleaner(DuplicatingPoolCleaner, CompositeCleaner):
    """Removes every pool with a long streak, a hotspot streak or a short streak that no witness rescues.

    A short streak's own boxes count as witnesses, and one witness rescues all short streaks in the pool. A streak
    can therefore only be rejected as short if `max_distance` is less than `grid_size`. Also adds `center_x` and
    `center_y` to the boxes.
    """

    name = "clean_composite_literal"

    def bad_streaks(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        streaks_with_cell = streaks.filter(has_cell())
        is_long_or_hotspot = self.is_long() | self.is_hotspot()
        if self.max_distance >= self.grid_size:
            return streaks_with_cell.filter(is_long_or_hotspot)
        short_streaks = materialize(
            streaks_with_cell.filter(self.is_short()).select(
                *PROBE_COLUMNS, "streak_id"
            )
        )
        rescued = self.witnesses(short_streaks, boxes, own_boxes_count=True).select(
            *POOL_KEYS, lit(True).alias("rescued")
        )
        joined = lookup(streaks_with_cell, materialize(rescued.distinct()), POOL_KEYS)
        return joined.filter(is_long_or_hotspot | (self.is_short() & isnull("rescued")))

    def _sentence(
        self, streaks: DataFrame, slots: DataFrame, boxes: DataFrame
    ) -> tuple[DataFrame, Callable]:
        removed_streaks, mark = super()._sentence(streaks, slots, boxes)
        return removed_streaks, lambda rows: mark(with_centers(rows))


LITERAL_CLEANERS = (
    LiteralStationaryCleaner(),
    LiteralVanishingCleaner(),
    LiteralCompositeCleaner(),
)
