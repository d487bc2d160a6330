"""Shared subqueries for the reference SQL. They sort all rows of each cell, so they only suit small datasets."""

IS_FINITE = "coalesce(isfinite(x) AND isfinite(y) AND isfinite(width) AND isfinite(height), false)"
IS_NON_FINITE = "coalesce(NOT (isfinite(x) AND isfinite(y) AND isfinite(width) AND isfinite(height)), false)"
BOX_COLUMNS_SQL = "source, frame, box_index, x, y, width, height"
INPUT_COLUMNS_SQL = f"{BOX_COLUMNS_SQL}, confidence, received_at"


def with_grid_cells(
    table: str = "detections", size: int | str = 20, shift: tuple[int, int] = (0, 0)
) -> str:
    """Build a subquery that adds each row's center, grid cell and recording-level `failed` flag."""
    return f"""(
        SELECT *, gx IS NOT NULL AND gy IS NOT NULL AS has_cell,
               bool_or({IS_NON_FINITE} OR (center_x IS NULL) <> (gx IS NULL) OR (center_y IS NULL) <> (gy IS NULL))
                   OVER (PARTITION BY source) AS failed
        FROM (SELECT *, x + width / 2 AS center_x, y + height / 2 AS center_y,
                     try_cast((center_x + {shift[0]}) / {size} AS int) AS gx,
                     try_cast((center_y + {shift[1]}) / {size} AS int) AS gy
              FROM {table}))"""


def with_streak_stats(max_gap: int | str, cells_sql: str = with_grid_cells()) -> str:
    """Build a subquery that adds streak statistics to each row."""
    return f"""(
        SELECT *, min(frame) OVER streak AS start_frame, max(frame) OVER streak AS end_frame,
               end_frame - start_frame AS duration, count(*) OVER streak AS n_boxes,
               avg(center_x) OVER streak AS avg_x, avg(center_y) OVER streak AS avg_y,
               coalesce(stddev_samp(x) FILTER (isfinite(x)) OVER streak, 0) AS x_std,
               coalesce(stddev_samp(y) FILTER (isfinite(y)) OVER streak, 0) AS y_std,
               coalesce(stddev_samp(width) FILTER (isfinite(width)) OVER streak, 0) AS w_std,
               coalesce(stddev_samp(height) FILTER (isfinite(height)) OVER streak, 0) AS h_std,
               max(streak_id) OVER cell + 1 AS recurrence_count,
               min(frame) OVER (cell ORDER BY streak_id RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS next_streak_start,
               row_number() OVER streak = 1 AS leads_streak
        FROM (SELECT *,
                     count(*) FILTER (step > {max_gap}) OVER (PARTITION BY source, gx, gy ORDER BY frame) AS streak_id
              FROM (SELECT *, frame - lag(frame) OVER (PARTITION BY source, gx, gy ORDER BY frame) AS step
                    FROM {cells_sql}))
        WINDOW cell AS (PARTITION BY source, gx, gy), streak AS (PARTITION BY source, gx, gy, streak_id))"""


def streaks(max_gap: int, cells_sql: str = with_grid_cells()) -> str:
    """Build a subquery with one row per streak."""
    return f"(FROM {with_streak_stats(max_gap, cells_sql)} WHERE has_cell AND leads_streak)"


def is_witness(max_distance: int | str = 100, frame_tolerance: int | str = 1) -> str:
    """Build a predicate that checks whether box `w` is a witness of streak `s`."""
    return f"""w.source = s.source AND w.has_cell AND (w.gx, w.gy, w.streak_id) <> (s.gx, s.gy, s.streak_id)
        AND w.frame BETWEEN s.start_frame - {frame_tolerance} AND s.end_frame + {frame_tolerance}
        AND least(abs(w.frame - s.start_frame), abs(w.frame - s.end_frame)) <= {frame_tolerance}
        AND greatest(abs(w.center_x - s.avg_x), abs(w.center_y - s.avg_y)) < {max_distance}"""


IS_STATIC = (
    "coalesce(has_cell AND duration > 16 AND greatest(w_std, h_std) < 10, false)"
)
IS_BANNED = f"bool_or({IS_STATIC}) OVER (PARTITION BY source, gx, gy)"
IS_STATIONARY = "coalesce(has_cell AND duration > 16 AND greatest(x_std, y_std) < 3 AND w_std < 10, false)"
IS_VANISHING = "coalesce(duration >= 16 AND coalesce(next_streak_start - end_frame > 24, true), false)"


def is_outside(top: int | str = 0, left: int | str = 0, right: int | str = 1640) -> str:
    """Build a predicate that checks whether a box's top-left corner is outside the region of interest."""
    return f"coalesce(y < {top} OR x < {left} OR x > {right}, false)"


def verdicts(predicate: str, relation: str = with_streak_stats(20)) -> str:
    """Build a subquery that excludes failed recordings and sets `is_removed` from a predicate on streak statistics."""
    return f"(SELECT *, {predicate} AS is_removed FROM {relation} WHERE NOT failed)"


def composite_verdicts(table: str = "detections") -> str:
    """Build the verdict subquery for the composite cleaner."""
    is_noise = f"duration < 3 AND NOT EXISTS (FROM boxes w WHERE {is_witness()})"
    predicate = f"coalesce(has_cell AND (duration > 900 OR recurrence_count > 5 OR ({is_noise})), false)"
    return f"(WITH boxes AS MATERIALIZED {with_streak_stats(30, with_grid_cells(table))} FROM {verdicts(predicate, 'boxes s')})"


def cleaner_verdicts(table: str = "detections") -> dict[str, str]:
    """Build the verdict subqueries for the four cleaners, keyed by cleaner name."""
    streak_stats_sql = with_streak_stats(20, with_grid_cells(table))
    return {
        "clean_static_cells": verdicts(
            f"{IS_BANNED} OR {is_outside(1000, 1000)}", streak_stats_sql
        ),
        "clean_stationary": verdicts(
            f"{IS_STATIONARY} OR {is_outside()}", streak_stats_sql
        ),
        "clean_vanishing": verdicts(f"has_cell AND {IS_VANISHING}", streak_stats_sql),
        "clean_composite": composite_verdicts(table),
    }


def literal_verdicts(table: str = "detections") -> dict[str, str]:
    """Build subqueries with verdicts and copy counts for the three cleaners in literal mode (the original rules)."""
    streak_id_window = "OVER (PARTITION BY source, streak_id)"

    def build_verdicts_with_copies(max_gap: int, predicate: str) -> str:
        return f"""(SELECT *, count(*) FILTER (leads_streak AND {predicate}) {streak_id_window} AS n_bad,
                           n_bad > 0 AS is_removed, greatest(n_bad, 1) AS copies
                    FROM {with_streak_stats(max_gap, with_grid_cells(table))} WHERE NOT failed)"""

    is_stationary = f"""max(frame) {streak_id_window} - min(frame) {streak_id_window} > 16 AND coalesce(stddev_samp(x) {streak_id_window}, 0) < 3
        AND coalesce(stddev_samp(y) {streak_id_window}, 0) < 3 AND coalesce(stddev_samp(width) {streak_id_window}, 0) < 10"""
    stationary_verdicts = verdicts(
        f"coalesce({is_stationary}, false) OR {is_outside()}",
        with_streak_stats(20, with_grid_cells(table)),
    )
    return {
        "clean_stationary": f"(SELECT *, 1 AS copies FROM {stationary_verdicts})",
        "clean_vanishing": build_verdicts_with_copies(20, IS_VANISHING),
        "clean_composite": build_verdicts_with_copies(
            30, "has_cell AND (duration > 900 OR recurrence_count > 5)"
        ),
    }


def with_camera(relation: str) -> str:
    """Build a left join that adds recording metadata from the catalogue."""
    return f"{relation} LEFT JOIN recordings USING (source)"


VERDICTS = cleaner_verdicts()
BOXES_WITH_CELL = f"(FROM {with_grid_cells()} WHERE has_cell)"
KEPT_BY_STATIONARY = f"(FROM {VERDICTS['clean_stationary']} WHERE NOT is_removed)"
ALL_SOURCES = "(SELECT source FROM detections UNION SELECT source FROM recordings)"

CELL_STATIC_STATS = f"""(
    SELECT source, gx, gy, count(*) FILTER (is_static AND leads_streak) AS n_static,
           min(frame) FILTER (is_static) AS first_frame, count(*) FILTER (is_static) AS static_boxes,
           count(*) FILTER (NOT is_static) AS visitor_boxes
    FROM (SELECT *, {IS_STATIC} AS is_static FROM {with_streak_stats(20)} WHERE has_cell) GROUP BY ALL)"""

LABELS = """(
    SELECT source, frame, box_index, is_real, review_id FROM box_reviews WHERE is_real IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, frame, box_index ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

POINTS = f"""(
    SELECT DISTINCT source, frame, x + width / 2 AS center_x, y + height / 2 AS center_y
    FROM detections WHERE frame IS NOT NULL AND {IS_FINITE})"""

TRACKED_POINTS = f"""(
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY center_x, center_y) AS id FROM {POINTS}),
    links AS MATERIALIZED (
        SELECT a.id AS a, b.id AS b, (a.center_x - b.center_x) ** 2 + (a.center_y - b.center_y) ** 2 AS squared
        FROM points a JOIN points b ON a.source = b.source AND a.frame + 1 = b.frame
        WHERE abs(a.center_x - b.center_x) < 100 AND abs(a.center_y - b.center_y) < 100
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY squared, b.id) = 1
            AND row_number() OVER (PARTITION BY b.id ORDER BY squared, a.id) = 1),
    walk AS (
        SELECT id, id AS track, 0::double AS step FROM points WHERE id NOT IN (SELECT b FROM links)
        UNION ALL SELECT b, track, sqrt(squared) FROM walk JOIN links ON a = id)
    FROM points JOIN walk USING (id))"""

CLEANER_COUNTS = " UNION ALL ".join(f"""SELECT source, '{name}' AS cleaner,
               CASE WHEN n_rows > 0 THEN 'ok' WHEN has_rows THEN 'error' ELSE 'empty' END AS status,
               if(status = 'empty', 0, n_rows) AS total, if(status = 'empty', 0, n_removed) AS removed
        FROM (SELECT source, source IN (SELECT source FROM detections) AS has_rows FROM {ALL_SOURCES}) LEFT JOIN (
            SELECT source, count(*) AS n_rows, count(*) FILTER (is_removed) AS n_removed FROM {verdicts_sql} GROUP BY ALL
        ) USING (source)""" for name, verdicts_sql in VERDICTS.items())
