"""Remove boilerplate lines shared by many sites, such as menus, cookie notices and licence lines.

Boilerplate is detected by counting the distinct sites that contain a line, ignoring repeats within a site.
Only built-in Spark SQL functions are used, and detection shuffles line hashes rather than text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from boxsift.llm.batches import temp_column_name
from boxsift.llm.skew import skew_join
from boxsift.operators.joins import broadcast_if_small
from boxsift.workspace import materialize

# Use two 64-bit hashes, since a single hash would have collisions on a large corpus.
LINE_KEYS = ("line_hash", "line_check")
MARGIN_IN_STANDARD_ERRORS = 6
BLANKS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 9,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text`; add `n_lines` and `n_removed_lines`.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept. With
    `keep_first`, a line is also kept in the document with the lowest `doc_id` that contains it, so that
    a widely republished article is not removed entirely.

    Null sites don't count toward `min_sites`, but their documents are still cleaned. Null text stays null and
    has zero lines. Duplicate rows are cleaned identically. The text is shuffled once if the edits table is
    too large to broadcast.
    """
    lines = line_occurrences(docs, site)
    matches = skew_join(
        lines,
        find_boilerplate_lines(lines, min_sites, sketch_bits),
        LINE_KEYS,
        "n_occurrences",
    )
    if keep_first:
        matches = matches.filter(~col("doc_id").eqNullSafe(col("first_doc_id")))
    id_col, hash_col, removed_col, lines_col = (temp_column_name() for _ in range(4))
    edits = materialize(
        matches.groupBy("doc_id", "text_hash").agg(collect_set("place").alias("places"))
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        xxhash64("text") == col(hash_col)
    )
    joined = docs.join(
        broadcast_if_small(edits.toDF(id_col, hash_col, removed_col)),
        join_condition,
        "left",
    )

    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), col(removed_col)
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: get(lines_col, pos)), "\n"
    )
    output_cols = {
        "text": when(isnull(removed_col), col("text")).otherwise(cleaned_text),
        "n_lines": _array_size_or_zero(lines_col),
        "n_removed_lines": _array_size_or_zero(removed_col),
    }
    return (
        joined.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_cols)
        .drop(id_col, hash_col, removed_col, lines_col)
    )


def line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Materialize one row per non-blank line, with its document, position (`place`), `site` and hashes."""
    hashed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), col(site).alias("site"), "text"
    )
    lines = hashed_docs.select(
        "doc_id",
        "text_hash",
        "site",
        posexplode(split("text", "\n")).alias("place", "line"),
    )
    non_blank = lines.withColumn("line", btrim("line", lit(BLANKS))).filter(
        col("line") != ""
    )
    hashes = {name: xxhash64(lit(name), "line") for name in LINE_KEYS}
    return materialize(non_blank.withColumns(hashes).drop("line"))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 9
) -> DataFrame:
    """Materialize the lines found on at least `min_sites` sites, with `n_occurrences` and `first_doc_id`.

    Each task pre-aggregates sites into one HyperLogLog sketch per line, so even a line on every page
    shuffles only one small row per task. The merged estimate is used only when it is far from the
    threshold. Lines within `MARGIN_IN_STANDARD_ERRORS` of it fall back to an exact distinct count.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    margin = min_sites * MARGIN_IN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    # Hash the site name because the sketch ignores empty strings.
    site_hash = when(isnotnull("site"), xxhash64("site"))
    line_stats = lines.groupBy(*LINE_KEYS).agg(
        hll_sketch_estimate(hll_sketch_agg(site_hash, sketch_bits)).alias("estimate"),
        count("*").alias("n_occurrences"),
        F.min("doc_id").alias("first_doc_id"),
    )
    candidates = materialize(
        line_stats.filter(col("estimate") >= math.floor(min_sites - margin))
    )
    is_above_margin = col("estimate") > math.ceil(min_sites + margin)

    borderline = skew_join(
        lines.select(*LINE_KEYS, "site"),
        candidates.filter(~is_above_margin),
        LINE_KEYS,
        "n_occurrences",
    )
    exact_counts = borderline.groupBy(*candidates.columns).agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).drop("n_sites")
    return materialize(
        candidates.filter(is_above_margin).unionByName(confirmed).drop("estimate")
    )


def _array_size_or_zero(name: str) -> Column:
    return coalesce(array_size(name), lit(0)).cast("long")
