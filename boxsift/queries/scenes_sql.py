"""DuckDB reference SQL for `boxsift.queries.scenes`."""

from boxsift.queries.common_sql import (
    CELL_STATIC_STATS,
    KEPT_BY_STATIONARY,
    BOXES_WITH_CELL,
    streaks,
    with_camera,
)

PERSISTENT_CLUTTER = f"""
    SELECT camera_id, gx, gy, n_sources, count(*) FILTER (n_static > 0) AS n_banned,
           sum(if(n_static > 0, 0, visitor_boxes))::bigint AS missed_boxes
    FROM (SELECT *, count(DISTINCT source) OVER (PARTITION BY camera_id) AS n_sources FROM {with_camera(CELL_STATIC_STATS)})
    WHERE camera_id IS NOT NULL GROUP BY ALL HAVING n_banned >= 2 AND 4 * n_banned >= n_sources"""

LONGEST_STREAKS = f"""
    SELECT camera_id,
           row_number() OVER (PARTITION BY camera_id ORDER BY duration DESC, source, gx, gy, start_frame)::int AS place,
           source, gx, gy, start_frame, duration, n_boxes, duration > 900 AS is_long
    FROM {with_camera(streaks(30))} WHERE duration IS NOT NULL QUALIFY place <= 10"""

APPROX_HEAVY_SPOTS = f"""
    SELECT camera_id, gx, gy, count(*) AS est_boxes FROM {with_camera(BOXES_WITH_CELL)}
    GROUP BY camera_id, gx, gy QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""

CLUTTER_REGIONS = f"""
    WITH RECURSIVE banned AS MATERIALIZED (FROM {CELL_STATIC_STATS} WHERE n_static > 0),
    reach AS (
        SELECT source, gx, gy, [gx, gy] AS origin FROM banned
        UNION
        SELECT source, b.gx, b.gy, origin FROM reach a JOIN banned b USING (source)
        WHERE abs(a.gx::bigint - b.gx) <= 1 AND abs(a.gy::bigint - b.gy) <= 1)
    SELECT source, region[1] AS gx, region[2] AS gy, count(*) AS n_cells,
           sum(static_boxes + visitor_boxes)::bigint AS n_boxes,
           max(banned.gx) AS max_gx, min(banned.gy) AS min_gy, max(banned.gy) AS max_gy
    FROM banned JOIN (SELECT source, gx, gy, min(origin) AS region FROM reach GROUP BY ALL) USING (source, gx, gy)
    GROUP BY source, region"""

_BOXES_PER_FRAME = f"(SELECT source, frame, count(*) AS n FROM {KEPT_BY_STATIONARY} WHERE frame IS NOT NULL GROUP BY ALL)"

HOURLY_ACTIVITY = f"""
    SELECT camera_id,
           to_timestamp(floor((epoch_us(started_at) + floor(frame * 1e6 / fps)) / 3600e6) * 3600) AS hour_start,
           sum(n)::bigint AS n_boxes, count(*) AS active_frames, count(DISTINCT source) AS n_sources,
           max(n) AS max_per_frame
    FROM {with_camera(_BOXES_PER_FRAME)} WHERE started_at IS NOT NULL AND fps > 0 GROUP BY ALL"""

PEAK_ACTIVITY = f"""
    FROM (SELECT source, frame AS start_frame, (sum(n) OVER stretch)::bigint AS n_boxes,
                 count(*) OVER stretch AS active_frames, n_boxes / sum(n) OVER (PARTITION BY source) AS share
          FROM {_BOXES_PER_FRAME}
          WINDOW stretch AS (PARTITION BY source ORDER BY frame RANGE BETWEEN CURRENT ROW AND 239 FOLLOWING))
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY n_boxes DESC, start_frame) = 1"""
