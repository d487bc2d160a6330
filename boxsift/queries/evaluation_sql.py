"""DuckDB SQL reference implementations of `boxsift.queries.evaluation`."""

from boxsift.queries.common_sql import (
    CLEANER_COUNTS,
    IS_FINITE,
    LABELS,
    VERDICTS,
    cleaner_verdicts,
    literal_verdicts,
    with_camera,
)

_NUMBERED_CTE = (
    "numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM detections)"
)
_VERDICTS_WITH_ID = cleaner_verdicts("numbered")
_COMPOSITE_VERDICTS = with_camera(VERDICTS["clean_composite"])

REMOVAL_REPORT = f"SELECT *, if(total = 0, 0, 100 * removed / total) AS removed_pct FROM ({CLEANER_COUNTS})"

CLEANER_AGREEMENT = f"""
    WITH {_NUMBERED_CTE}
    SELECT a.is_removed AS by_static_cells, b.is_removed AS by_stationary, c.is_removed AS by_vanishing,
           d.is_removed AS by_composite, count(*) AS n_boxes, count(DISTINCT a.source) AS n_sources,
           count(*) / sum(count(*)) OVER () AS share
    FROM {_VERDICTS_WITH_ID["clean_static_cells"]} a JOIN {_VERDICTS_WITH_ID["clean_stationary"]} b USING (id)
    JOIN {_VERDICTS_WITH_ID["clean_vanishing"]} c USING (id) JOIN {_VERDICTS_WITH_ID["clean_composite"]} d USING (id)
    GROUP BY 1, 2, 3, 4"""

LITERAL_MODE_DIFFERENCES = f"WITH {_NUMBERED_CTE} " + " UNION ALL ".join(
    f"""SELECT c.source, '{name}' AS cleaner, count(*) AS total,
               count(*) FILTER (l.is_removed AND c.is_removed) AS both_removed,
               count(*) FILTER (l.is_removed AND NOT c.is_removed) AS only_literal,
               count(*) FILTER (c.is_removed AND NOT l.is_removed) AS only_corrected,
               sum(copies - 1)::bigint AS extra_copies
        FROM {_VERDICTS_WITH_ID[name]} c JOIN {literal_sql} l USING (id) GROUP BY ALL"""
    for name, literal_sql in literal_verdicts("numbered").items()
)

SCORE_CLEANERS = " UNION ALL ".join(
    f"""SELECT '{name}' AS cleaner, camera_id,
               count(*) FILTER (is_removed AND NOT is_real) AS false_removed,
               count(*) FILTER (is_removed AND is_real) AS real_removed,
               count(*) FILTER (NOT is_removed AND NOT is_real) AS false_kept,
               count(*) FILTER (NOT is_removed AND is_real) AS real_kept,
               false_removed / nullif(false_removed + real_removed, 0) AS removal_precision,
               false_removed / nullif(false_removed + false_kept, 0) AS removal_recall
        FROM {with_camera(verdicts_sql)} JOIN {LABELS} USING (source, frame, box_index) GROUP BY camera_id"""
    for name, verdicts_sql in VERDICTS.items()
)

COMPARE_DETECTOR_RUNS = f"""
    WITH boxes AS MATERIALIZED (
        SELECT DISTINCT is_new, source, frame, x, y, width, height
        FROM (SELECT *, false AS is_new FROM detections UNION ALL SELECT *, true FROM redetections)
        WHERE frame IS NOT NULL AND {IS_FINITE} AND least(width, height) > 0),
    matched AS (
        SELECT *, (
            SELECT max(shared / (areas - shared)) FROM (
                SELECT a.width * a.height + b.width * b.height AS areas,
                       greatest(least(a.x + a.width, b.x + b.width) - greatest(a.x, b.x), 0)
                       * greatest(least(a.y + a.height, b.y + b.height) - greatest(a.y, b.y), 0) AS shared
                FROM boxes b WHERE b.source = a.source AND b.frame = a.frame AND b.is_new <> a.is_new)
            WHERE shared / (areas - shared) >= 0.5) AS best
        FROM boxes a)
    SELECT source, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
           count(*) FILTER (NOT is_new AND best IS NULL) AS n_lost,
           count(*) FILTER (is_new AND best IS NULL) AS n_added,
           avg(best) FILTER (NOT is_new) AS mean_overlap
    FROM (SELECT DISTINCT source FROM redetections) LEFT JOIN matched USING (source) GROUP BY ALL"""

DENSITY_BEFORE_AFTER = f"""
    SELECT camera_id, gx, gy, count(*) AS n_before, count(*) FILTER (NOT is_removed) AS n_after,
           count(DISTINCT source) AS n_sources, avg(is_removed::int) AS removed_share
    FROM {_COMPOSITE_VERDICTS} WHERE has_cell GROUP BY ALL"""

REMOVAL_ROLLUP = f"""
    SELECT CASE grouping(site, camera_id, day)
                WHEN 0 THEN 'day' WHEN 1 THEN 'camera' WHEN 3 THEN 'site' ELSE 'all' END AS level,
           site, camera_id, day, count(DISTINCT source) AS n_sources, count(*) AS total,
           count(*) FILTER (is_removed) AS removed, 100 * removed / total AS removed_pct
    FROM (SELECT *, make_timestamp(epoch_us(started_at))::date AS day
          FROM {_COMPOSITE_VERDICTS} LEFT JOIN cameras USING (camera_id))
    GROUP BY ROLLUP (site, camera_id, day) HAVING count(*) > 0"""

REMOVAL_RATE_OUTLIERS = f"""
    WITH rates AS (
        SELECT source, camera_id, count(*) FILTER (is_removed) / count(*) AS rate
        FROM {_COMPOSITE_VERDICTS} WHERE camera_id IS NOT NULL GROUP BY ALL),
    centered AS (SELECT *, median(rate) OVER (PARTITION BY camera_id) AS median_rate FROM rates)
    SELECT *, median(abs(rate - median_rate)) OVER camera AS mad,
           count(*) OVER camera >= 5 AND abs(rate - median_rate) > 5 * mad + 1e-9 AS is_outlier
    FROM centered WINDOW camera AS (PARTITION BY camera_id)"""
