"""Parameter sweeps for threshold tuning. Each sweep computes streaks once and evaluates all settings on them."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from boxsift.functions.geometry import Grid, has_cell
from boxsift.functions.numeric import frames_between, null_as_false
from boxsift.operators.catalogue import with_camera
from boxsift.operators.cleaners import (
    CompositeCleaner,
    StaticCellCleaner,
    StationaryCleaner,
)
from boxsift.operators.flags import flag_indexed_streaks
from boxsift.operators.gaps import cell_hits
from boxsift.operators.joins import union_all
from boxsift.operators.ordered import with_preceding_max
from boxsift.operators.shards import compute_recording_stats
from boxsift.operators.streaks import StreakFinder
from boxsift.schema import CELL_KEY, REQUIRED_COLUMNS
from boxsift.workspace import materialize


def static_threshold_sweep(
    boxes: DataFrame,
    duration_limits: Sequence[int] = (8, 16, 32, 64),
    size_limits: Sequence[int] = (2, 5, 10, 20),
    cleaner: StaticCellCleaner = StaticCellCleaner(),
) -> DataFrame:
    """Count the excluded cells and boxes, and the affected recordings, for each pair of duration and size limits."""
    settings = list(product(duration_limits, size_limits))
    static_flags = [
        bool_or(replace(cleaner, duration_limit=duration, size_limit=size).is_static())
        for duration, size in settings
    ]
    counts = (
        cleaner.streaks(boxes)
        .groupBy(*CELL_KEY)
        .agg(F.sum("n_boxes").alias("n_boxes"), array(*static_flags).alias("bans"))
        .select("source", "n_boxes", posexplode("bans").alias("setting", "is_banned"))
        .filter("is_banned")
        .groupBy("setting")
        .agg(
            count("*").alias("n_cells"),
            F.sum("n_boxes").alias("n_boxes"),
            count_distinct("source").alias("n_sources"),
        )
    )
    return _join_settings(counts, ("duration_limit", "size_limit"), settings)


def grid_and_gap_sweep(
    boxes: DataFrame,
    grid_sizes: Sequence[int] = (10, 20, 40),
    max_gaps: Sequence[int] = (10, 20, 30, 60),
    cleaner: CompositeCleaner = CompositeCleaner(),
) -> DataFrame:
    """Count streaks and hotspots for each pair of grid size and maximum gap.

    Streaks are computed only for the smallest gap. For larger gaps they are merged as segments: a merged
    streak starts with a segment that follows a gap above the limit and ends with one that precedes such a gap.
    """
    keys = ("grid", *CELL_KEY)
    finder = StreakFinder(min(max_gaps), keys=keys)
    gap_before = frames_between("previous_streak_end", "start_frame")
    gap_after = frames_between("end_frame", "next_streak_start")
    streaks = finder.find(_explode_by_grid(boxes, [Grid(size) for size in grid_sizes]))
    segments = materialize(
        streaks.select(
            *keys,
            "start_frame",
            "end_frame",
            gap_before.alias("before"),
            gap_after.alias("after"),
        )
    )
    streak_starts = {
        f"opened_{gap}": when(~null_as_false(col("before") <= gap), col("start_frame"))
        for gap in max_gaps
    }

    def count_streaks(gap: int) -> Column:
        is_streak_end = ~null_as_false(col("after") <= gap)
        duration = frames_between(
            coalesce(streak_starts[f"opened_{gap}"], f"opened_{gap}"), "end_frame"
        )
        return struct(
            count_if(is_streak_end).alias("recurrence_count"),
            count_if(is_streak_end & (duration < cleaner.min_duration)).alias(
                "n_short"
            ),
            count_if(is_streak_end & (duration > cleaner.max_duration)).alias("n_long"),
        )

    has_neighbor = null_as_false(least("before", "after") <= max(max_gaps))
    mergeable_segments = with_preceding_max(
        segments.filter(has_neighbor), keys, col("start_frame"), streak_starts
    )
    counts = (
        union_all([mergeable_segments, segments.filter(~has_neighbor)])
        .groupBy(*keys)
        .agg(array(*map(count_streaks, max_gaps)).alias("tallies"))
        .select("grid", posexplode("tallies").alias("gap", "tally"))
        .select((col("grid") * len(max_gaps) + col("gap")).alias("setting"), "tally.*")
        .groupBy("setting")
        .agg(
            count("*").alias("n_cells"),
            F.sum("recurrence_count").alias("n_streaks"),
            F.sum("n_short").alias("n_short"),
            F.sum("n_long").alias("n_long"),
            count_if(cleaner.is_hotspot()).alias("n_hotspots"),
        )
    )
    return _join_settings(
        counts, ("grid_size", "max_gap"), list(product(grid_sizes, max_gaps))
    )


def rescue_tolerance_sweep(
    boxes: DataFrame,
    max_distances: Sequence[int] = (25, 50, 100, 200),
    frame_tolerances: Sequence[int] = (1, 2, 3),
    cleaner: CompositeCleaner = CompositeCleaner(),
) -> DataFrame:
    """Count the short streaks rescued by a nearby detection for each pair of distance and frame tolerance."""
    settings = list(product(max_distances, frame_tolerances))
    max_tolerance_cleaner = replace(
        cleaner, max_distance=max(max_distances), frame_tolerance=max(frame_tolerances)
    )
    candidates = cleaner.streaks(boxes).filter(cleaner.is_short())
    short_streaks = materialize(
        candidates.select(*CELL_KEY, "start_frame", "end_frame", "avg_x", "avg_y")
    )
    rescue_flags = [
        F.min(when(col("frame_offset") <= tolerance, col("distance"))) < distance
        for distance, tolerance in settings
    ]
    counts = (
        max_tolerance_cleaner.witnesses(short_streaks, boxes)
        .groupBy(*CELL_KEY, "start_frame")
        .agg(array(*rescue_flags).alias("rescues"))
        .select(posexplode("rescues").alias("setting", "is_rescued"))
        .groupBy("setting")
        .agg(count_if("is_rescued").alias("n_rescued"))
    )
    param_names = ("max_distance", "frame_tolerance")
    n_short = lit(short_streaks.count()).cast("long").alias("n_short")
    return _join_settings(counts, param_names, settings).select(
        *param_names, n_short, "n_rescued"
    )


def frame_gap_distribution(
    boxes: DataFrame, recordings: DataFrame, grid: Grid = Grid(), max_gap: int = 60
) -> DataFrame:
    """Compute each camera's distribution of frame gaps between detections in a cell, capping gaps at `max_gap + 1`."""
    gaps = cell_hits(grid.place(boxes), grid).filter(isnotnull("gap"))
    counts = (
        with_camera(gaps, recordings)
        .groupBy("camera_id", least("gap", lit(max_gap + 1)).cast("int").alias("gap"))
        .agg(count("*").alias("n_gaps"))
    )
    window = Window.partitionBy("camera_id")
    return counts.withColumn(
        "cum_share",
        F.sum("n_gaps").over(window.orderBy("gap")) / F.sum("n_gaps").over(window),
    )


def grid_shift_sensitivity(
    boxes: DataFrame, cleaner: StationaryCleaner = StationaryCleaner()
) -> DataFrame:
    """Count each recording's boxes removed on the base grid, and on any and all of four grids offset by half a cell."""
    grids = [
        Grid(cleaner.grid_size, *shift)
        for shift in product((0, cleaner.grid_size / 2), repeat=2)
    ]
    finder = replace(cleaner.finder, keys=("grid", *CELL_KEY))
    boxes = materialize(boxes.select("source", *REQUIRED_COLUMNS))
    recording_stats = compute_recording_stats(boxes)
    streaks, slots = finder.find_by_recording(
        boxes, recording_stats, lambda df: _explode_by_grid(df, grids)
    )
    filtered = streaks.filter(cleaner.is_stationary())
    stationary = materialize(
        filtered.select(
            "grid", *CELL_KEY, "start_frame", "end_frame", "has_null_frames"
        )
    )

    boxes = recording_stats.gather(boxes)
    removal_flags = []
    for grid_id, grid in enumerate(grids):
        is_current_grid = col("grid") == grid_id
        index = cleaner.finder.index(
            stationary.filter(is_current_grid),
            slots=None if slots is None else slots.filter(is_current_grid),
        )
        boxes = flag_indexed_streaks(boxes, index, grid, f"_on_grid_{grid_id}")
        removal_flags.append(
            col(f"_on_grid_{grid_id}") | cleaner.region.excludes_corner()
        )
    counts = boxes.groupBy("source").agg(
        count("*").alias("total"),
        count_if(removal_flags[0]).alias("removed_base"),
        count_if(greatest(*removal_flags)).alias("removed_any"),
        count_if(least(*removal_flags)).alias("removed_all"),
        bool_or(greatest(*(grid.rejects() for grid in grids))).alias("failed"),
    )
    return counts.filter("not failed").drop("failed")


def _explode_by_grid(boxes: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Explode each box into one row per grid on which it has a cell, in a single scan. `grid` is the grid's index."""
    cells = (
        struct(*(cell_index.alias(name) for name, cell_index in grid.numbers().items()))
        for grid in grids
    )
    exploded = boxes.select(
        "source", *REQUIRED_COLUMNS, posexplode(array(*cells)).alias("grid", "cell")
    )
    return exploded.select("*", "cell.*").filter(has_cell())


def _join_settings(
    counts: DataFrame, param_names: Sequence[str], settings: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Replace the `setting` index with its parameter values, and zero-fill settings missing from `counts`."""
    id_range = counts.sparkSession.range(len(settings), numPartitions=1)
    setting_ids = id_range.select(col("id").cast("int").alias("setting"))
    param_columns = (
        get(lit(list(values)), "setting").alias(name)
        for name, values in zip(param_names, zip(*settings))
    )
    return (
        setting_ids.join(counts, "setting", "left")
        .fillna(0)
        .select(*param_columns, *counts.drop("setting").columns)
    )
