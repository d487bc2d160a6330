"""DuckDB reference SQL for the queries in `boxsift.queries.profiles` that have exact results."""

from boxsift.queries.common_sql import IS_FINITE, INPUT_COLUMNS_SQL, with_camera

SCAN_DETECTIONS = "FROM detections"

HEXBIN_DENSITY = """
    WITH corners AS (
        SELECT x, y, min(x) OVER () AS x_min, max(x) OVER () AS x_max, min(y) OVER () AS y_min, max(y) OVER () AS y_max
        FROM detections WHERE isfinite(x) AND isfinite(y)),
    widened AS (
        SELECT x, y, x_min - if(x_min = x_max, 0.5, 0) AS x_lo, x_max + if(x_min = x_max, 0.5, 0) AS x_hi,
               y_min - if(y_min = y_max, 0.5, 0) AS y_lo, y_max + if(y_min = y_max, 0.5, 0) AS y_hi
        FROM corners),
    padded AS (
        SELECT * REPLACE (x_lo - 1e-9 * (x_hi - x_lo) AS x_lo, x_hi + 1e-9 * (x_hi - x_lo) AS x_hi) FROM widened),
    scaled AS (
        SELECT *, (x - x_lo) / (x_hi - x_lo) * 100 AS u, (y - y_lo) / (y_hi - y_lo) * 57 AS v,
               (u - u::int) ** 2 + 3 * (v - v::int) ** 2
                   < (u - (floor(u) + 0.5)) ** 2 + 3 * (v - (floor(v) + 0.5)) ** 2 AS on_lattice,
               if(on_lattice, 2 * u::int, 2 * floor(u)::int + 1) AS hx,
               if(on_lattice, 2 * v::int, 2 * floor(v)::int + 1) AS hy
        FROM padded)
    SELECT hx, hy, x_lo + hx * (x_hi - x_lo) / 200 AS hex_x, y_lo + hy * (y_hi - y_lo) / 114 AS hex_y, count(*) AS n
    FROM scaled GROUP BY ALL"""

EXPLORE_DETECTIONS = HEXBIN_DENSITY

DATASET_SHAPE = """
    SELECT count(*) AS n_rows, (SELECT count(*)::int FROM (DESCRIBE detections)) AS n_columns FROM detections"""

PREVIEW = f"FROM detections ORDER BY {INPUT_COLUMNS_SQL} LIMIT 5"

_AS_DOUBLES = (
    "frame::double AS frame, box_index::double AS box_index, x, y, width, height"
)

NUMERIC_COLUMNS = f"SELECT {_AS_DOUBLES} FROM detections"

COMPLETE_ROWS = """
    FROM detections WHERE frame IS NOT NULL AND NOT (isnan(x) OR isnan(y) OR isnan(width) OR isnan(height))"""

COLUMN_HISTOGRAMS = """
    WITH extents AS (
        SELECT *, if(min(v) OVER whole = max(v) OVER whole, 0.5, 0) AS margin,
               min(v) OVER whole - margin AS low, max(v) OVER whole + margin AS high
        FROM detections UNPIVOT (v FOR column_name IN (x, y, width, height))
        WHERE isfinite(v) WINDOW whole AS (PARTITION BY column_name)),
    binned AS (SELECT *, least(floor((v - low) / (high - low) * 500), 499)::int AS bin FROM extents)
    SELECT column_name, bin, low + bin * (high - low) / 500 AS lo, low + (bin + 1) * (high - low) / 500 AS hi,
           count(*) AS n
    FROM binned GROUP BY ALL"""

BOX_OVERLAY = f"""
    SELECT source, frame, box_index, x AS x0, y AS y0, x + width AS x1, y + height AS y1,
           (frame - min(frame) OVER ()) / greatest(max(frame) OVER () - min(frame) OVER (), 1) AS frame_norm
    FROM detections WHERE {IS_FINITE}"""

COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT *, if(isfinite(v), v, NULL) AS sound FROM (SELECT source, {_AS_DOUBLES} FROM detections)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (frame, box_index, x, y, width, height)))
    SELECT source, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
           count(v) - count(sound) AS n_non_finite,
           min(sound) AS min_value, max(sound) AS max_value, avg(sound) AS mean_value,
           if(count(sound) = 1, 0, stddev_samp(sound)) AS std_value
    FROM cells GROUP BY ALL"""

BOX_COVERAGE_RASTER = f"""
    SELECT camera_id, tx::int AS tx, ty::int AS ty, count(*) AS n_boxes, avg(frame) AS mean_frame
    FROM {with_camera("detections")}
    JOIN range(205) across(tx) ON x <= 8 * tx + 4 AND 8 * tx + 4 < x + width
    JOIN range(154) down(ty) ON y <= 8 * ty + 4 AND 8 * ty + 4 < y + height
    WHERE {IS_FINITE} GROUP BY ALL"""
