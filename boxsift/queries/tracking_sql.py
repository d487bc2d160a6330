"""DuckDB reference SQL for the queries in `boxsift.queries.tracking` that can be expressed in SQL."""

from boxsift.queries.common_sql import (
    TRACKED_POINTS,
    with_grid_cells,
    streaks,
    with_camera,
)

LINK_FLIGHT_TRACKS = f"""
    SELECT source, min(frame) AS start_frame, arg_min(center_x, frame) AS start_x, arg_min(center_y, frame) AS start_y,
           max(frame) AS end_frame, arg_max(center_x, frame) AS end_x, arg_max(center_y, frame) AS end_y,
           sum(step) AS path_length
    FROM {TRACKED_POINTS} GROUP BY source, track"""

_STARTS_IN, _ENDS_IN = (
    f"({endpoint}_y >= coalesce(roi_top, 0) AND {endpoint}_x BETWEEN coalesce(roi_left, 0) AND coalesce(roi_right, 1640))"
    for endpoint in ("start", "end")
)

ENTRANCE_TRAFFIC = f"""
    SELECT source, count(*) FILTER (NOT {_STARTS_IN} AND {_ENDS_IN}) AS n_arrivals,
           count(*) FILTER ({_STARTS_IN} AND NOT {_ENDS_IN}) AS n_departures,
           count(*) FILTER ({_STARTS_IN} AND {_ENDS_IN}) AS n_inside,
           count(*) FILTER (NOT {_STARTS_IN} AND NOT {_ENDS_IN}) AS n_outside
    FROM {with_camera(f"({LINK_FLIGHT_TRACKS})")} LEFT JOIN cameras USING (camera_id)
    WHERE end_frame - start_frame >= 3 GROUP BY ALL"""

MERGE_BORDER_STREAKS = f"""
    WITH RECURSIVE streaks AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY start_frame, gx, gy) AS id
        FROM {streaks(20, with_grid_cells("(FROM detections WHERE frame IS NOT NULL)"))}),
    touching AS MATERIALIZED (
        SELECT a.id AS a, b.id AS b FROM streaks a JOIN streaks b USING (source)
        WHERE a.start_frame <= b.end_frame AND b.start_frame <= a.end_frame
          AND abs(a.avg_x - b.avg_x) < 10 AND abs(a.avg_y - b.avg_y) < 10),
    reach AS (SELECT id, id AS origin FROM streaks UNION SELECT b, origin FROM reach JOIN touching ON a = id)
    SELECT source, min(start_frame) AS start_frame, arg_min(gx, id) AS gx, arg_min(gy, id) AS gy,
           max(end_frame) AS end_frame,
           count(*) AS n_streaks, sum(n_boxes)::bigint AS n_boxes,
           weighted_avg(avg_x, n_boxes) AS avg_x, weighted_avg(avg_y, n_boxes) AS avg_y
    FROM streaks JOIN (SELECT id, min(origin) AS object FROM reach GROUP BY ALL) USING (id)
    GROUP BY source, object HAVING count(*) > 1"""
