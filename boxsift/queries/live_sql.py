"""DuckDB batch SQL for the final state of the streaming tables in `boxsift.queries.live`."""

from boxsift.queries.common_sql import (
    CELL_STATIC_STATS,
    INPUT_COLUMNS_SQL,
    POINTS,
    IS_VANISHING,
    with_grid_cells,
    with_streak_stats,
    streaks,
    with_camera,
)

STREAM_INGEST_BOXES = f"""
    SELECT {INPUT_COLUMNS_SQL}, if(frame IS NULL OR box_index IS NULL, 1, count(*) OVER box) AS n_versions
    FROM detections WINDOW box AS (PARTITION BY source, frame, box_index)
    QUALIFY frame IS NULL OR box_index IS NULL
         OR row_number() OVER (
                box ORDER BY received_at DESC, x DESC, y DESC, width DESC, height DESC, confidence DESC) = 1"""

STREAM_CLEAN_VANISHING = f"SELECT {INPUT_COLUMNS_SQL}, {IS_VANISHING} AS is_removed FROM {with_streak_stats(20)} WHERE has_cell"

STREAM_STREAKS = f"""
    SELECT source, gx, gy, start_frame, end_frame, n_boxes AS frame_count, avg_x, avg_y
    FROM {streaks(20, with_grid_cells("(FROM detections WHERE frame IS NOT NULL)"))}"""

STREAM_STATIC_CELLS = f"SELECT source, gx, gy, n_static, first_frame FROM {CELL_STATIC_STATS} WHERE n_static > 0"

STREAM_HOTSPOT_ALERTS = f"""
    SELECT source, gx, gy, start_frame AS alert_frame, recurrence_count FROM {streaks(30)} WHERE streak_id = 5"""

STREAM_RESCUE_BOXES = f"""
    WITH points AS MATERIALIZED {POINTS}
    FROM points a SEMI JOIN (SELECT *, frame + unnest([-1, 1]) AS adjacent FROM points) b
      ON a.source = b.source AND a.frame = b.adjacent
     AND abs(a.center_x - b.center_x) < 100 AND abs(a.center_y - b.center_y) < 100"""

STREAM_ROI_ACTIVITY = f"""
    SELECT camera_id, window_start, count(*) AS n_boxes, count(*) FILTER (is_outside) AS n_outside,
           count(*) FILTER (is_outside) / count(*) AS outside_share
    FROM (SELECT camera_id, to_timestamp((floor(epoch_us(received_at) / 300e6) - unnest([0, 1])) * 300) AS window_start,
                 (isfinite(y) AND y < coalesce(roi_top, 0))
                 OR (isfinite(x) AND (x < coalesce(roi_left, 0) OR x > coalesce(roi_right, 1640))) AS is_outside
          FROM {with_camera("detections")} LEFT JOIN cameras USING (camera_id))
    GROUP BY ALL"""

STREAM_LATE_BOXES = """
    SELECT source, count(*) AS n_boxes, count(*) FILTER (lateness > 0) AS n_late,
           count(*) FILTER (lateness > 30) AS n_beyond_gap, max(lateness) AS max_lateness
    FROM (SELECT source, greatest(max(frame) OVER earlier - frame, 0) AS lateness
          FROM detections WHERE frame IS NOT NULL
          WINDOW earlier AS (PARTITION BY source ORDER BY epoch_us(received_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY ALL"""
