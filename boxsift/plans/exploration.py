"""Profile detector output: its shape, a row preview, and the data for density and box overlay plots."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from boxsift.reports import profiling
from boxsift.schema import REQUIRED_COLUMNS, find_missing_columns
from boxsift.sources.tables import read_detections

logger = logging.getLogger(__name__)

VIEWS = {
    "density": (("x", "y"), profiling.hexbin_density),
    "rectangles": (REQUIRED_COLUMNS, profiling.box_overlay),
}


@dataclass(frozen=True)
class ExplorationResult:
    """The result of `explore`. `skipped` maps each view missing from `views` to the reason it was skipped."""

    n_rows: int
    n_columns: int
    preview: list[Row]
    numeric: DataFrame
    views: dict[str, DataFrame]
    skipped: dict[str, str]


def explore(
    spark: SparkSession, path: str, views_dir: str, pattern: str = "*"
) -> ExplorationResult:
    """Profile the matching recordings together, and write each view whose columns exist to a new subdirectory."""
    boxes = read_detections(spark, path, pattern)
    n_rows, n_columns = profiling.dataset_shape(boxes).first()
    preview = profiling.preview(boxes).collect()
    logger.info(
        "%d rows and %d columns, starting with:\n%s",
        n_rows,
        n_columns,
        "\n".join(map(str, preview)),
    )

    views, skipped = {}, {}
    for name, (required_columns, build_view) in VIEWS.items():
        if missing := find_missing_columns(boxes, required_columns):
            skipped[name] = f"missing columns: {', '.join(missing)}"
            logger.warning("Skipped the %s view; %s", name, skipped[name])
        else:
            build_view(boxes).write.parquet(f"{views_dir}/{name}")
            views[name] = spark.read.parquet(f"{views_dir}/{name}")
    return ExplorationResult(
        n_rows,
        n_columns,
        preview,
        profiling.select_numeric_columns(boxes),
        views,
        skipped,
    )
