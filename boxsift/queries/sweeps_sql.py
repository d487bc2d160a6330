"""DuckDB reference SQL for `boxsift.queries.sweeps`, evaluating each parameter combination independently."""

from itertools import product

from boxsift.queries.common_sql import (
    IS_STATIONARY,
    with_grid_cells,
    is_outside,
    is_witness,
    with_streak_stats,
    streaks,
    verdicts,
    with_camera,
)

STATIC_THRESHOLD_SWEEP = f"WITH streaks AS MATERIALIZED {streaks(20)} " + " UNION ALL ".join(
    f"""SELECT {duration} AS duration_limit, {size} AS size_limit, count(*) AS n_cells,
               coalesce(sum(n), 0)::bigint AS n_boxes, count(DISTINCT source) AS n_sources
        FROM (SELECT source, sum(n_boxes) AS n FROM streaks GROUP BY source, gx, gy
              HAVING bool_or(duration > {duration} AND greatest(w_std, h_std) < {size}))"""
    for duration, size in product((8, 16, 32, 64), (2, 5, 10, 20))
)

GRID_AND_GAP_SWEEP = " UNION ALL ".join(
    f"""SELECT {size} AS grid_size, {gap} AS max_gap, count(*) FILTER (streak_id = 0) AS n_cells, count(*) AS n_streaks,
               count(*) FILTER (duration < 3) AS n_short, count(*) FILTER (duration > 900) AS n_long,
               count(*) FILTER (streak_id = 5) AS n_hotspots
        FROM {streaks(gap, with_grid_cells(size=size))}"""
    for size, gap in product((10, 20, 40), (10, 20, 30, 60))
)

RESCUE_REACH_SWEEP = f"WITH boxes AS MATERIALIZED {with_streak_stats(30)} " + " UNION ALL ".join(
    f"""SELECT {distance} AS max_distance, {tolerance} AS frame_tolerance, count(*) AS n_short,
               count(*) FILTER (EXISTS (FROM boxes w WHERE {is_witness(distance, tolerance)})) AS n_rescued
        FROM boxes s WHERE has_cell AND leads_streak AND duration < 3"""
    for distance, tolerance in product((25, 50, 100, 200), (1, 2, 3))
)

FRAME_GAP_DISTRIBUTION = f"""
    SELECT *, sum(n_gaps) OVER (camera ORDER BY gap) / sum(n_gaps) OVER camera AS cum_share
    FROM (SELECT camera_id, least(step, 61)::int AS gap, count(*) AS n_gaps
          FROM {with_camera(with_streak_stats(20))} WHERE has_cell AND step > 0 GROUP BY ALL)
    WINDOW camera AS (PARTITION BY camera_id)"""

_VERDICTS_PER_GRID = " UNION ALL ".join(
    f"""SELECT id, source, is_removed, {shift == (0, 0)} AS is_base
        FROM {verdicts(f"{IS_STATIONARY} OR {is_outside()}", with_streak_stats(20, with_grid_cells("numbered", shift=shift)))}"""
    for shift in product((0, 10), repeat=2)
)

GRID_SHIFT_SENSITIVITY = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM detections)
    SELECT source, count(*) AS total, count(*) FILTER (on_base) AS removed_base,
           count(*) FILTER (on_any) AS removed_any, count(*) FILTER (on_all) AS removed_all
    FROM (SELECT id, source, bool_or(is_removed AND is_base) AS on_base, bool_or(is_removed) AS on_any,
                 bool_and(is_removed) AS on_all
          FROM ({_VERDICTS_PER_GRID}) GROUP BY ALL HAVING count(*) = 4)
    GROUP BY ALL"""
