"""Four rules for separating false detections from bees.

Each cleaner is an immutable set of thresholds. It evaluates streaks, which are far fewer than boxes, and
joins only the rejected ones back. The cleaners are alternatives: each starts from raw boxes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from boxsift.functions.geometry import Grid, Region, has_cell, with_centers
from boxsift.functions.measures import (
    POSITION_STDDEVS,
    MEAN_CENTER,
    SIZE_STDDEVS,
    WIDTH_STDDEV,
    Count,
    Measure,
    stddev_below,
)
from boxsift.functions.names import column_named
from boxsift.functions.numeric import frames_between, null_as_false, shift_frame
from boxsift.operators.catalogue import camera_region
from boxsift.operators.flags import flag_indexed_streaks, flag_stored_cells
from boxsift.operators.joins import exclude_recordings, lookup, union_all
from boxsift.operators.shards import (
    SHARD,
    RecordingStats,
    replicate_to_shards,
    gather,
    shard_count,
    compute_recording_stats,
    with_shard,
)
from boxsift.operators.streaks import StreakFinder, StreakIndex
from boxsift.operators.witnesses import (
    PROBE_COLUMNS,
    with_witnessed,
    find_witness_pairs,
)
from boxsift.schema import CELL_KEY, require_columns
from boxsift.session import run_concurrently
from boxsift.workspace import materialize

OUTSIDE_COUNT = Count("is_outside", "n_outside")
POOL_KEYS = ("source", "streak_id")


def drop_corrupt_recordings(boxes: DataFrame, is_corrupt: Column) -> DataFrame:
    """Drop every recording that contains a corrupt box."""
    return exclude_recordings(
        boxes, boxes.filter(is_corrupt).select("source").distinct()
    )


def kept_boxes(marked: DataFrame) -> DataFrame:
    """Return the boxes that a cleaner keeps, without the `is_removed` column."""
    return marked.filter(~col("is_removed")).drop("is_removed")


def removed_boxes(marked: DataFrame) -> DataFrame:
    """Return the boxes that a cleaner removes, without the `is_removed` column."""
    return marked.filter("is_removed").drop("is_removed")


@dataclass(frozen=True)
class CleaningResult:
    """The result of evaluating a cleaner on a DataFrame of boxes.

    `mark` adds `is_removed` to those boxes, or to any subset of them. `counts` has each recording's `total`
    and `removed` box counts, and whether it `failed` because of a corrupt box. Boxes already partitioned by
    `census.gather` are marked without another shuffle.
    """

    mark: Callable[[DataFrame], DataFrame]
    counts: DataFrame
    census: RecordingStats


@dataclass(frozen=True)
class Cleaner(ABC):
    """Base class that defines the grid, the maximum gap within a streak, and corrupt recording handling.

    `measures` are the statistics that the rule tests. `weight` optionally names the column that holds how many
    boxes a marked row represents: one for each bad streak with the same `POOL_KEYS`. Otherwise a row counts once.
    """

    name: ClassVar[str]
    measures: ClassVar[Sequence[Measure]] = ()
    weight: ClassVar[str | None] = None

    grid_size: int = 20
    max_gap: int = 20

    def __post_init__(self) -> None:
        if self.grid_size <= 0 or self.max_gap < 0:
            raise ValueError(
                "grid_size must be positive and max_gap must not be negative"
            )

    @property
    def grid(self) -> Grid:
        return Grid(self.grid_size)

    @property
    def finder(self) -> StreakFinder:
        return StreakFinder(self.max_gap, self.measures)

    @property
    def reasons(self) -> list[str]:
        """The extra columns that are written only for removed boxes."""
        return [self.weight] if self.weight else []

    def streaks(self, boxes: DataFrame) -> DataFrame:
        """Find the streaks in the boxes and compute the measures that this cleaner tests."""
        require_columns(boxes)
        return self.finder.find(self.grid.place(boxes))

    def usable(self, boxes: DataFrame) -> DataFrame:
        """Return the boxes of recordings that can be cleaned; one corrupt box fails its whole recording."""
        require_columns(boxes)
        return drop_corrupt_recordings(boxes, self.grid.rejects())

    def apply(self, boxes: DataFrame) -> DataFrame:
        """Drop corrupt recordings and add a non-null `is_removed` to the remaining boxes."""
        return self.mark(self.usable(boxes))

    def mark(self, boxes: DataFrame) -> DataFrame:
        """Add `is_removed` to every box. The caller is responsible for handling failed recordings."""
        return self.assess(boxes).mark(boxes)

    def assess(self, boxes: DataFrame) -> CleaningResult:
        """Evaluate the rule. Boxes are scanned for counts and for streaks, and rescanned only to find witnesses."""
        require_columns(boxes)
        finder = replace(self.finder, measures=(*self.measures, OUTSIDE_COUNT))
        enriched = with_centers(boxes).withColumns(
            self.grid.numbers() | {OUTSIDE_COUNT.column: self.is_outside()}
        )
        stats = compute_recording_stats(
            boxes,
            {OUTSIDE_COUNT.name: self.is_outside(), "n_corrupt": self.grid.rejects()},
        )
        rejected, mark = self._sentence(
            *finder.find_by_recording(enriched, stats), stats.label(boxes)
        )

        n_emitted = col("n_boxes") * (col(self.weight) if self.weight else 1)
        count_deltas = rejected.select(
            "source",
            n_emitted - col("n_boxes"),
            n_emitted - col(OUTSIDE_COUNT.name),
            lit(False),
        )
        base_counts = stats.recordings.select(
            "source",
            "n_boxes",
            OUTSIDE_COUNT.name,
            (col("n_corrupt") > 0).alias("failed"),
        )
        by_source = base_counts.union(count_deltas).groupBy("source")
        totals = F.sum("n_boxes").alias("total"), F.sum(OUTSIDE_COUNT.name).alias(
            "removed"
        )
        is_removed = col("is_removed") | self.is_outside()
        return CleaningResult(
            lambda df: mark(df).withColumn("is_removed", is_removed),
            by_source.agg(*totals, bool_or("failed").alias("failed")),
            stats,
        )

    @abstractmethod
    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return the streaks whose boxes are removed. `boxes` is provided for rules that need box-level data."""

    def is_outside(self) -> Column:
        """True for a box that is removed for lying outside the region of interest."""
        return lit(False)

    def bad_streaks(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return the streaks that violate the rule. Unless the cleaner has a `weight`, no other streaks are removed."""
        return self.judge(streaks, boxes)

    def _sentence(
        self, streaks: DataFrame, slot_sizes: DataFrame, boxes: DataFrame
    ) -> tuple[DataFrame, Callable]:
        """Return materialized box counts for the rejected groups, and a function that adds `is_removed` to boxes."""
        index = self.finder.index(
            self.judge(streaks, boxes), "n_boxes", OUTSIDE_COUNT.name, slots=slot_sizes
        )
        return index.streaks(), partial(
            flag_indexed_streaks, index=index, grid=self.grid, name="is_removed"
        )


@dataclass(frozen=True)
class StaticCellCleaner(Cleaner):
    """Excludes, for the whole recording, each cell that ever held a persistent object of constant size.

    Boxes outside the region are removed too, but they still count towards streaks.
    """

    name = "clean_static_cells"
    measures = SIZE_STDDEVS

    duration_limit: int = 16
    size_limit: float = 10
    region: Region = Region(top=1000, left=1000)

    def is_static(self) -> Column:
        """True for a streak that exceeds the duration limit with near-constant width and height."""
        has_stable_size = stddev_below("w_std", self.size_limit) & stddev_below(
            "h_std", self.size_limit
        )
        return null_as_false((col("duration") > self.duration_limit) & has_stable_size)

    def is_outside(self) -> Column:
        return self.region.excludes_corner()

    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        static_cells = (
            streaks.filter(has_cell() & self.is_static()).select(*CELL_KEY).distinct()
        )
        return lookup(streaks, materialize(static_cells), CELL_KEY, "left_semi")

    def _sentence(
        self, streaks: DataFrame, slot_sizes: DataFrame, boxes: DataFrame
    ) -> tuple[DataFrame, Callable]:
        """Join boxes on the cell key. Whole cells are excluded, so no streaks need to be materialized."""
        count_aggs = (
            F.sum(name).alias(name) for name in ("n_boxes", OUTSIDE_COUNT.name)
        )
        null_frame = when(col("has_null_frames"), 0)
        cells = (
            streaks.filter(has_cell())
            .groupBy(*CELL_KEY)
            .agg(
                *count_aggs,
                bool_or(self.is_static()).alias("is_banned"),
                F.min(least("start_frame", null_frame)).alias("first"),
                F.max(greatest("end_frame", null_frame)).alias("last"),
            )
        )
        static_cells = materialize(cells.filter("is_banned"))
        frame_bounds = (col("first"), col("last"))
        return static_cells, lambda df: flag_stored_cells(
            df, static_cells, self.grid, "is_removed", slot_sizes, frame_bounds
        )


@dataclass(frozen=True)
class PerCameraCleaner(StaticCellCleaner):
    """The static-cell rule, with grid, gap and region read from columns of each box.

    `boxsift.operators.catalogue.with_camera_settings` adds those columns.
    """

    name = "clean_with_camera_settings"

    @property
    def grid(self) -> Grid:
        return Grid(col("grid_size"))

    @property
    def finder(self) -> StreakFinder:
        return StreakFinder(col("max_gap"), self.measures, (*CELL_KEY, "max_gap"))

    def is_outside(self) -> Column:
        return camera_region().excludes_corner()


@dataclass(frozen=True)
class StationaryCleaner(Cleaner):
    """Removes persistent streaks that barely move, and boxes outside the region."""

    name = "clean_stationary"
    measures = (*POSITION_STDDEVS, WIDTH_STDDEV)

    duration_limit: int = 16
    position_limit: float = 3
    width_limit: float = 10
    region: Region = Region()

    def is_stationary(self) -> Column:
        """True for a streak that exceeds the duration limit with a stable corner and width; height is not tested."""
        has_stable_position = stddev_below("x_std", self.position_limit) & stddev_below(
            "y_std", self.position_limit
        )
        return null_as_false(
            (col("duration") > self.duration_limit)
            & has_stable_position
            & stddev_below("w_std", self.width_limit)
        )

    def is_outside(self) -> Column:
        return self.region.excludes_corner()

    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        return streaks.filter(has_cell() & self.is_stationary())


@dataclass(frozen=True)
class VanishingCleaner(Cleaner):
    """Removes persistent streaks whose cell has no further detection within the lookahead."""

    name = "clean_vanishing"

    min_duration: int = 16
    lookahead: int = 24

    def is_lasting(self) -> Column:
        """True for a streak of at least the minimum duration."""
        return null_as_false(col("duration") >= self.min_duration)

    def is_vanishing(self) -> Column:
        """True for a persistent streak that is not followed by another within `lookahead` frames."""
        return self.is_lasting() & ~null_as_false(
            frames_between("end_frame", "next_streak_start") <= self.lookahead
        )

    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        return streaks.filter(has_cell() & self.is_vanishing())


@dataclass(frozen=True)
class CompositeCleaner(Cleaner):
    """Removes very long streaks, flickering cells and short noise, but keeps fast-moving bees.

    A fast bee leaves a short streak in every cell it crosses. It is distinguished from noise by a
    witness: a box from another streak that is nearby in space and time.
    """

    name = "clean_composite"
    measures = MEAN_CENTER

    max_gap: int = 30
    min_duration: int = 3
    max_duration: int = 900
    max_recurrence: int = 5
    max_distance: float = 100
    frame_tolerance: int = 1

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_distance <= 0 or self.frame_tolerance < 0:
            raise ValueError(
                "max_distance must be positive and frame_tolerance must not be negative"
            )

    def is_short(self) -> Column:
        """True for a streak shorter than `min_duration`, which is treated as noise unless it has a witness."""
        return null_as_false(col("duration") < self.min_duration)

    def is_long(self) -> Column:
        """True for a streak longer than `max_duration`, which is treated as background or dust."""
        return null_as_false(col("duration") > self.max_duration)

    def is_hotspot(self) -> Column:
        """True if streaks recur in the cell more often than is plausible for a returning bee."""
        return col("recurrence_count") > self.max_recurrence

    def witnesses(
        self,
        short_streaks: DataFrame,
        boxes: DataFrame,
        *box_columns: str,
        own_boxes_count: bool = False,
    ) -> DataFrame:
        """Return (short streak, witness) pairs, including each witness's `box_columns`."""
        gridded_boxes = self.grid.place(boxes).select(
            *CELL_KEY, "frame", "center_x", "center_y", *box_columns
        )
        return find_witness_pairs(
            short_streaks,
            gridded_boxes,
            self.max_distance,
            self.frame_tolerance,
            own_boxes_count,
        )

    def judge(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return the streaks to remove, skipping the witness search for those already rejected for another reason."""
        return self._reasons(
            streaks, boxes, self.is_short() & ~self.is_long() & ~self.is_hotspot()
        )

    def explain(self, streaks: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return the streaks to remove, with all reason flags: `is_noise`, `is_long` and `in_hotspot`."""
        return self._reasons(streaks, boxes, self.is_short())

    def _reasons(
        self, streaks: DataFrame, boxes: DataFrame, needs_witness: Column
    ) -> DataFrame:
        is_candidate = has_cell() & (
            self.is_short() | self.is_long() | self.is_hotspot()
        )
        candidates = materialize(streaks.filter(is_candidate), compact=True)
        # Boxes are the streamed side of the join and matches are deduplicated immediately. A semi-join from the
        # streaks' side would have to buffer the boxes instead, and could not split a skewed frame.
        if n_shards := shard_count(boxes):
            probes = gather(
                with_shard(
                    candidates.filter(needs_witness), n_shards, col("start_frame")
                )
            )
            frame_margin = self.frame_tolerance + max(self.min_duration, 0)
            centers = self.grid.place(boxes).select(
                *CELL_KEY, "frame", "center_x", "center_y"
            )
            nearby_boxes = replicate_to_shards(
                centers,
                n_shards,
                shift_frame("frame", -frame_margin),
                shift_frame("frame", frame_margin),
            )
            probe_results = with_witnessed(
                probes, nearby_boxes, self.max_distance, self.frame_tolerance
            )
            annotated = union_all(
                [probe_results.drop(SHARD), candidates.filter(~needs_witness)]
            )
        else:
            join_keys = [*CELL_KEY, "start_frame"]
            pairs = self.witnesses(
                candidates.filter(needs_witness).select(*PROBE_COLUMNS), boxes
            )
            witnessed = (
                pairs.select(*join_keys).distinct().withColumn("witnessed", lit(True))
            )
            annotated = candidates.join(witnessed.hint("merge"), join_keys, "left")
        reasons = {
            "is_noise": needs_witness & ~null_as_false(col("witnessed")),
            "is_long": self.is_long(),
            "in_hotspot": self.is_hotspot(),
        }
        flagged = annotated.withColumns(reasons)
        return flagged.filter(
            col("is_noise") | col("is_long") | col("in_hotspot")
        ).drop("witnessed")


def is_corrupt_for_any(cleaners: Sequence[Cleaner]) -> Column:
    """True for a box that any of the cleaners considers corrupt; the finest grid is the strictest."""
    return min(cleaners, key=lambda cleaner: cleaner.grid_size).grid.rejects()


def mark_per_cleaner(
    boxes: DataFrame, cleaners: Sequence[Cleaner], subset: DataFrame | None = None
) -> DataFrame:
    """Add one column per cleaner, named after it, with the number of times it counts the box as removed.

    The count is 0 or 1, except for cleaners with a `weight`. Rules are evaluated on all boxes, but if `subset` is
    given, only its rows are returned. Cleaners that have the same grid and gap share one streak search and
    one join back to the boxes, and all those joins share one shuffle.
    """
    stats, indexes = _evaluate_cleaners(boxes, cleaners)
    marked = stats.gather(boxes if subset is None else subset)
    for grid, index in indexes:
        marked = index.attach(marked, grid.cell())
    decisions = {
        cleaner.name: coalesce(cleaner.name, cleaner.is_outside().cast("int"))
        for cleaner in cleaners
    }
    return marked.withColumns(decisions).drop(SHARD)


def get_decisions_per_cleaner(
    boxes: DataFrame, cleaners: Sequence[Cleaner]
) -> DataFrame:
    """Return only `source` and the columns that `mark_per_cleaner` adds, shuffling cells instead of box geometry."""
    stats, indexes = _evaluate_cleaners(boxes, cleaners)
    cell_columns = {
        f"{axis}_{grid.size}": number
        for grid, _ in indexes
        for axis, number in grid.numbers().items()
    }
    outside_flags = {
        f"outside_{cleaner.name}": cleaner.is_outside().cast("int")
        for cleaner in cleaners
    }
    marked = stats.gather(boxes.withColumns(cell_columns | outside_flags))
    for grid, index in indexes:
        marked = index.attach(
            marked,
            {axis: column_named(f"{axis}_{grid.size}") for axis in grid.numbers()},
        )
    decisions = (
        coalesce(cleaner.name, f"outside_{cleaner.name}").alias(cleaner.name)
        for cleaner in cleaners
    )
    return marked.select("source", *decisions)


def _evaluate_cleaners(
    boxes: DataFrame, cleaners: Sequence[Cleaner]
) -> tuple[RecordingStats, list[tuple[Grid, StreakIndex]]]:
    """Return the recording statistics, and an index of decisions for each (grid size, max gap) pair."""
    require_columns(boxes)
    groups: dict[tuple[int, int], list[Cleaner]] = {}
    for cleaner in cleaners:
        groups.setdefault((cleaner.grid_size, cleaner.max_gap), []).append(cleaner)
    stats = compute_recording_stats(boxes)
    jobs = (
        partial(_evaluate_cleaner_group, boxes, stats, group)
        for group in groups.values()
    )
    indexes = run_concurrently(boxes.sparkSession, jobs)
    return stats, [
        (Grid(grid_size), index) for (grid_size, _), index in zip(groups, indexes)
    ]


def _evaluate_cleaner_group(
    boxes: DataFrame, stats: RecordingStats, cleaners: Sequence[Cleaner]
) -> StreakIndex:
    """Index the streaks that any of the cleaners removes, with one column per cleaner."""
    first, *others = cleaners
    measures = tuple(
        dict.fromkeys(measure for cleaner in cleaners for measure in cleaner.measures)
    )
    finder = StreakFinder(first.max_gap, measures)
    streaks, slot_sizes = finder.find_by_recording(
        with_centers(boxes).withColumns(first.grid.numbers()), stats
    )
    streaks, boxes = (
        materialize(streaks, compact=True) if others else streaks
    ), stats.label(boxes)

    streak_columns = (
        *CELL_KEY,
        "streak_id",
        "start_frame",
        "end_frame",
        "has_null_frames",
    )
    names = [cleaner.name for cleaner in cleaners]
    weighted_names = [cleaner.name for cleaner in cleaners if cleaner.weight]
    flagged = union_all(
        cleaner.bad_streaks(streaks, boxes).select(
            *streak_columns, lit(1).alias(cleaner.name)
        )
        for cleaner in cleaners
    )
    if weighted_names:
        # A pool has at most one streak per cell. The aggregation and the window sum reuse the same shuffle.
        flagged = union_all([flagged, streaks.select(*streak_columns)]).repartition(
            *POOL_KEYS
        )
    merged = flagged.groupBy(*streak_columns).agg(
        *(F.max(name).alias(name) for name in names)
    )
    weights = {
        name: F.sum(name).over(Window.partitionBy(*POOL_KEYS))
        for name in weighted_names
    }
    return finder.index(
        merged.withColumns(weights).dropna("all", subset=names),
        *names,
        slots=slot_sizes,
    )


DEFAULT_CLEANERS = (
    StaticCellCleaner(),
    StationaryCleaner(),
    VanishingCleaner(),
    CompositeCleaner(),
)
