"""DuckDB reference SQL for the queries in `boxsift.queries.models` that have exact results."""

from boxsift.queries.common_sql import (
    IS_FINITE,
    IS_STATIONARY,
    KEPT_BY_STATIONARY,
    LABELS,
    with_streak_stats,
    with_camera,
)

LEARN_STATIONARY_THRESHOLDS = f"""
    FROM (
        SELECT camera_id, duration_limit, position_limit, width_limit, count(*) AS n_labelled,
               count(*) FILTER (is_real = coalesce(has_cell AND duration > duration_limit
                   AND greatest(x_std, y_std) < position_limit AND w_std < width_limit, false)) AS n_errors,
               count(*) FILTER (is_real = {IS_STATIONARY}) AS default_errors
        FROM (SELECT *, unnest([4, 8, 16, 32]) AS duration_limit
              FROM (SELECT *, unnest([1, 2, 3, 4, 6]) AS position_limit
                    FROM (SELECT *, unnest([2, 5, 10, 20]) AS width_limit
                          FROM {with_camera(with_streak_stats(20))} JOIN {LABELS} USING (source, frame, box_index))))
        WHERE NOT failed AND camera_id IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY camera_id ORDER BY n_errors, duration_limit DESC, position_limit, width_limit) = 1"""

LEARN_BOX_SIZE = f"""
    WITH points AS (
        SELECT camera_id, sqrt(width * height) AS size, center_y AS level FROM {with_camera(KEPT_BY_STATIONARY)}
        WHERE camera_id IS NOT NULL AND {IS_FINITE} AND least(width, height) > 0),
    fitted AS (
        SELECT *, regr_intercept(size, level) OVER camera AS intercept, regr_slope(size, level) OVER camera AS slope,
               size - intercept - slope * level AS residual
        FROM points WINDOW camera AS (PARTITION BY camera_id)
        QUALIFY count(*) OVER camera >= 30 AND count(DISTINCT level) OVER camera > 1)
    SELECT camera_id, count(*) AS n_boxes, intercept, slope, rmse,
           count(*) FILTER (abs(residual) > 3 * rmse + 1e-9) AS n_outliers
    FROM (SELECT *, sqrt(avg(residual ** 2) OVER (PARTITION BY camera_id)) AS rmse FROM fitted) GROUP BY ALL"""
