"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

BOILERPLATE_REMOVAL = """
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
widespread AS (
    SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
),
rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (widespread.trimmed IS NULL), '') AS text,
        count(*) AS n_lines,
        count(widespread.trimmed) AS n_removed_lines
    FROM lines LEFT JOIN widespread USING (trimmed)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT
    doc_id,
    min(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = min(doc_id) OVER equal_texts AS kept,
    sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW equal_texts AS (PARTITION BY spaced)
"""
