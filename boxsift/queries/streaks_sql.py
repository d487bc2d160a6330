"""DuckDB reference SQL for `boxsift.queries.streaks`.

`assign_streaks` is omitted: when boxes share a cell and frame, it is unspecified which one is assigned the gap.
"""

from boxsift.queries.common_sql import (
    BOX_COLUMNS_SQL,
    CELL_STATIC_STATS,
    IS_STATIONARY,
    IS_VANISHING,
    with_grid_cells,
    is_outside,
    is_witness,
    with_streak_stats,
    streaks,
)

_STREAK_KEY = "source, gx, gy, streak_id"

BOX_CENTERS = f"SELECT {BOX_COLUMNS_SQL}, center_x, center_y FROM {with_grid_cells()}"

GRID_CELLS = f"SELECT {BOX_COLUMNS_SQL}, gx, gy FROM {with_grid_cells()}"

FLAG_OUTSIDE_ROI = (
    f"SELECT {BOX_COLUMNS_SQL}, {is_outside(1000, 1000)} AS outside_roi FROM detections"
)

FRAME_GAPS = f"""
    SELECT source, gx, gy, frame, count(*) AS n_boxes, nullif(max(step), 0) AS gap
    FROM {with_streak_stats(20)} WHERE has_cell AND frame IS NOT NULL GROUP BY ALL"""

STREAK_SUMMARY = f"""
    SELECT {_STREAK_KEY}, start_frame, end_frame, duration, n_boxes AS frame_count, avg_x, avg_y FROM {streaks(30)}"""

STREAK_SPREAD = f"""
    SELECT {_STREAK_KEY}, duration, x_std, y_std, w_std, h_std, {IS_STATIONARY} AS is_stationary FROM {streaks(20)}"""

NEXT_STREAK = f"SELECT {_STREAK_KEY}, start_frame, end_frame, next_streak_start FROM {streaks(20)}"

STATIONARY_STREAKS = f"SELECT {_STREAK_KEY}, duration, x_std, y_std, w_std, h_std FROM {streaks(20)} WHERE {IS_STATIONARY}"

SHORT_STREAKS = f"{STREAK_SUMMARY} WHERE duration < 3"

LONG_STREAKS = f"{STREAK_SUMMARY} WHERE duration > 900"

STATIC_CELLS = f"FROM {CELL_STATIC_STATS} WHERE n_static > 0"

VANISHING_STREAKS = f"""
    SELECT {_STREAK_KEY}, start_frame, end_frame, next_streak_start, {IS_VANISHING} AS is_vanishing
    FROM {streaks(20)} WHERE duration >= 16"""

CELL_RECURRENCE = f"""
    SELECT source, gx, gy, recurrence_count, count(*) AS n_boxes, recurrence_count > 5 AS is_hotspot
    FROM {with_streak_stats(30)} WHERE has_cell GROUP BY ALL"""

HOTSPOT_CELLS = f"SELECT source, gx, gy, recurrence_count, n_boxes FROM ({CELL_RECURRENCE}) WHERE is_hotspot"

FLAG_BY_CELL = f"SELECT {BOX_COLUMNS_SQL}, has_cell AND recurrence_count > 5 AS in_hotspot FROM {with_streak_stats(30)}"

FLAG_BY_STREAK = f"SELECT {BOX_COLUMNS_SQL}, coalesce(has_cell AND duration > 900, false) AS is_background FROM {with_streak_stats(30)}"

_STREAKS_WITH_WITNESS_COUNTS = f"""(
    WITH boxes AS MATERIALIZED {with_streak_stats(30)}
    SELECT *, (SELECT count(*) FROM boxes w WHERE {is_witness()}) AS n_witnesses
    FROM boxes s WHERE has_cell AND leads_streak)"""

RESCUE_STREAKS = f"""
    SELECT {_STREAK_KEY}, start_frame, end_frame, n_witnesses, n_witnesses > 0 AS is_rescued
    FROM {_STREAKS_WITH_WITNESS_COUNTS} WHERE duration < 3"""

COMPOSITE_REMOVALS = f"""
    SELECT {_STREAK_KEY}, n_boxes, coalesce(duration < 3 AND n_witnesses = 0, false) AS is_noise,
           coalesce(duration > 900, false) AS is_long, recurrence_count > 5 AS in_hotspot
    FROM {_STREAKS_WITH_WITNESS_COUNTS} WHERE NOT failed AND (is_noise OR is_long OR in_hotspot)"""
