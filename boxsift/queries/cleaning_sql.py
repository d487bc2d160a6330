"""DuckDB SQL reference implementations of `boxsift.queries.cleaning`."""

from boxsift.queries.common_sql import (
    CLEANER_COUNTS,
    IS_FINITE,
    INPUT_COLUMNS_SQL,
    IS_BANNED,
    TRACKED_POINTS,
    IS_VANISHING,
    VERDICTS,
    composite_verdicts,
    with_grid_cells,
    is_outside,
    literal_verdicts,
    with_streak_stats,
    verdicts,
    with_camera,
)

_LITERAL_VERDICTS = literal_verdicts()

CLEAN_STATIC_CELLS = (
    f"SELECT {INPUT_COLUMNS_SQL}, is_removed FROM {VERDICTS['clean_static_cells']}"
)
CLEAN_STATIONARY = (
    f"SELECT {INPUT_COLUMNS_SQL}, is_removed FROM {VERDICTS['clean_stationary']}"
)
CLEAN_VANISHING = (
    f"SELECT {INPUT_COLUMNS_SQL}, is_removed FROM {VERDICTS['clean_vanishing']}"
)
CLEAN_COMPOSITE = (
    f"SELECT {INPUT_COLUMNS_SQL}, is_removed FROM {VERDICTS['clean_composite']}"
)
CLEAN_STATIONARY_LITERAL = f"SELECT {INPUT_COLUMNS_SQL}, streak_id, is_removed FROM {_LITERAL_VERDICTS['clean_stationary']}"
CLEAN_VANISHING_LITERAL = f"SELECT {INPUT_COLUMNS_SQL}, is_removed, copies FROM {_LITERAL_VERDICTS['clean_vanishing']}"
CLEAN_COMPOSITE_LITERAL = f"SELECT {INPUT_COLUMNS_SQL}, center_x, center_y, is_removed, copies FROM {_LITERAL_VERDICTS['clean_composite']}"

SPLIT_FLAGGED = f"SELECT {INPUT_COLUMNS_SQL} FROM {VERDICTS['clean_static_cells']} WHERE NOT is_removed"

CLEAN_BY_NAME_PATTERNS = f"""
    FROM ({CLEANER_COUNTS}) WHERE cleaner = CASE
        WHEN contains(source, '-3_20260107') THEN 'clean_stationary'
        WHEN contains(source, '-15_2026') THEN 'clean_static_cells'
        WHEN contains(source, '2025') THEN 'clean_vanishing'
        ELSE 'clean_composite' END"""

_DETECTIONS_WITH_SETTINGS = (
    f"(FROM {with_camera('detections')} LEFT JOIN cameras USING (camera_id))"
)
_PER_CAMERA_STREAKS = with_streak_stats(
    "if(max_gap > 0, max_gap, 20)",
    with_grid_cells(_DETECTIONS_WITH_SETTINGS, "if(grid_size > 0, grid_size, 20)"),
)
_OUTSIDE_CAMERA_ROI = is_outside(
    "coalesce(roi_top, 0)", "coalesce(roi_left, 0)", "coalesce(roi_right, 1640)"
)

CLEAN_WITH_CAMERA_SETTINGS = f"""
    SELECT {INPUT_COLUMNS_SQL}, camera_id, is_removed FROM {verdicts(f"{IS_BANNED} OR {_OUTSIDE_CAMERA_ROI}", _PER_CAMERA_STREAKS)}"""

CHAINED_CLEANING = f"""
    WITH first_stage AS MATERIALIZED ({CLEAN_STATIONARY}),
    survivors AS (SELECT {INPUT_COLUMNS_SQL} FROM first_stage WHERE NOT is_removed)
    SELECT {INPUT_COLUMNS_SQL}, 'clean_stationary' AS removed_by FROM first_stage WHERE is_removed
    UNION ALL SELECT {INPUT_COLUMNS_SQL}, if(is_removed, 'clean_composite', NULL) FROM {composite_verdicts("survivors")}"""

CLEAN_UNTIL_STABLE = f"""
    WITH RECURSIVE boxes AS MATERIALIZED (FROM {with_streak_stats(20)} WHERE NOT failed),
    lasting AS MATERIALIZED (FROM boxes WHERE has_cell AND leads_streak AND duration >= 16),
    removals AS (
        SELECT source, gx, gy, streak_id, 1 AS removed_in_round FROM lasting WHERE {IS_VANISHING}
        UNION ALL
        SELECT source, gx, gy, lasting.streak_id, removed_in_round + 1 FROM removals JOIN lasting USING (source, gx, gy)
        WHERE lasting.streak_id + 1 = removals.streak_id AND NOT {IS_VANISHING})
    SELECT {INPUT_COLUMNS_SQL}, removed_in_round FROM boxes LEFT JOIN removals USING (source, gx, gy, streak_id)"""

CLEAN_BY_TRACK = f"""
    WITH judged AS (
        SELECT source, frame, center_x, center_y, max(frame) OVER whole - min(frame) OVER whole AS track_duration,
               greatest(stddev_samp(center_x) OVER whole, stddev_samp(center_y) OVER whole) AS spread
        FROM {TRACKED_POINTS} WINDOW whole AS (PARTITION BY track))
    SELECT {INPUT_COLUMNS_SQL}, track_duration,
           CASE WHEN track_duration < 3 THEN 'noise' WHEN track_duration > 16 AND spread < 3 THEN 'stationary'
                ELSE 'kept' END AS verdict
    FROM (SELECT *, if({IS_FINITE}, x + width / 2, NULL) AS center_x, y + height / 2 AS center_y FROM detections)
    LEFT JOIN judged USING (source, frame, center_x, center_y)"""
