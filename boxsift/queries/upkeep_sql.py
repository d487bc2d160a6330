"""DuckDB reference SQL for the queries in `boxsift.queries.upkeep` that can be expressed in SQL."""

from boxsift.queries.common_sql import (
    ALL_SOURCES,
    INPUT_COLUMNS_SQL,
    IS_BANNED,
    LABELS,
    IS_NON_FINITE,
    VERDICTS,
    cleaner_verdicts,
    is_outside,
    with_streak_stats,
    verdicts,
    with_camera,
)

VALIDATE_DETECTIONS = f"""
    SELECT source,
           CASE WHEN {IS_NON_FINITE} THEN 'non_finite'
                WHEN x IS NULL OR y IS NULL OR width IS NULL OR height IS NULL THEN 'null_geometry'
                WHEN frame IS NULL OR frame < 0 THEN 'bad_frame'
                WHEN least(width, height) <= 0 THEN 'empty_box'
                WHEN x >= 1640 OR y >= 1232 OR least(x + width, y + height) <= 0 THEN 'off_image'
                ELSE 'ok' END AS verdict,
           count(*) AS n_rows, count(*) - count(DISTINCT ({INPUT_COLUMNS_SQL})) AS n_repeats
    FROM detections GROUP BY ALL"""

RECONCILE_RECORDINGS = """
    WITH received AS (
        SELECT source, count(*) AS n_rows, count(DISTINCT frame) AS n_seen,
               min(frame) AS first_frame, max(frame) AS last_frame
        FROM detections GROUP BY ALL)
    SELECT source,
           CASE WHEN recordings.source IS NULL THEN 'unlisted' WHEN n_rows IS NULL THEN 'empty'
                WHEN last_frame >= n_frames THEN 'overrun' ELSE 'ok' END AS status,
           coalesce(n_rows, 0) AS n_boxes, coalesce(n_seen, 0) AS frames_seen, first_frame, last_frame,
           coalesce(camera_id IN (SELECT camera_id FROM cameras), false) AS camera_known
    FROM received FULL JOIN recordings USING (source)"""

DETECTION_BLACKOUTS = f"""
    WITH lit AS (SELECT source, frame FROM detections WHERE frame >= 0 UNION SELECT source, -1 FROM {ALL_SOURCES})
    SELECT source, frame + 1 AS first_frame,
           coalesce(lead(frame) OVER (PARTITION BY source ORDER BY frame), n_frames) - 1 AS last_frame,
           last_frame - frame AS n_dark
    FROM {with_camera("lit")} QUALIFY n_dark >= 240"""

RECLEAN_REDELIVERED = f"""
    WITH second_run AS MATERIALIZED {cleaner_verdicts("redetections")["clean_vanishing"]}
    SELECT {INPUT_COLUMNS_SQL}, is_removed, 'redetections' AS origin FROM second_run
    UNION ALL SELECT {INPUT_COLUMNS_SQL}, is_removed, 'detections' FROM {VERDICTS["clean_vanishing"]}
    WHERE source NOT IN (SELECT source FROM second_run)"""

RETUNE_CLEANING = f"""
    WITH both_runs AS (
        SELECT {INPUT_COLUMNS_SQL}, 1 AS n, is_removed::int AS first, 0 AS second FROM {VERDICTS["clean_static_cells"]}
        UNION ALL
        SELECT {INPUT_COLUMNS_SQL}, 0, 0, is_removed::int FROM {verdicts(f"{IS_BANNED} OR {is_outside()}", with_streak_stats(30))}),
    equal_rows AS (SELECT {INPUT_COLUMNS_SQL}, sum(n) AS n, sum(first) AS first, sum(second) AS second FROM both_runs GROUP BY ALL)
    SELECT source, if(sum(n) IS NULL, 'error', 'ok') AS status, sum(first)::bigint AS removed_before,
           sum(n - second)::bigint AS kept, sum(second)::bigint AS removed,
           sum(greatest(first, second) - second)::bigint AS n_restored,
           sum(greatest(first, second) - first)::bigint AS n_newly_removed
    FROM (SELECT DISTINCT source FROM detections) LEFT JOIN equal_rows USING (source) GROUP BY source"""

ARCHIVE_BY_CAMERA_DAY = f"""
    SELECT camera_id, make_timestamp(epoch_us(started_at))::date AS day, count(DISTINCT source) AS n_sources,
           count(*) AS n_boxes, max(received_at) AS last_received
    FROM {with_camera(VERDICTS["clean_composite"])} WHERE NOT is_removed GROUP BY ALL"""

MERGE_REVIEW_OVERRIDES = f"""
    SELECT {INPUT_COLUMNS_SQL}, is_removed AS rule_removed, coalesce(NOT is_real, is_removed) AS is_removed, review_id
    FROM {VERDICTS["clean_stationary"]} LEFT JOIN {LABELS} USING (source, frame, box_index)"""
