"""Columns and keys shared by every job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

IMAGE_WIDTH = 1640
IMAGE_HEIGHT = 1232

INDEX_COLUMNS = ("frame", "box_index")
GEOMETRY_COLUMNS = ("x", "y", "width", "height")
STANDARD_COLUMNS = (*INDEX_COLUMNS, *GEOMETRY_COLUMNS)
REQUIRED_COLUMNS = ("frame", *GEOMETRY_COLUMNS)
BOX_COLUMNS = ("source", *STANDARD_COLUMNS)

FRAME_KEY = ("source", "frame")
CELL_KEY = ("source", "gx", "gy")
STREAK_KEY = (*CELL_KEY, "streak_id")

DETECTIONS_SCHEMA = (
    "source string, frame bigint, box_index bigint, x double, y double, width double, height double, "
    "confidence double, received_at timestamp"
)
RAW_FILES_SCHEMA = "file_name string, modified_at timestamp, content binary"


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in `columns` that are missing from `df`."""
    return [name for name in columns if name not in df.columns]


def require_columns(
    df: DataFrame, columns: Iterable[str] = ("source", *REQUIRED_COLUMNS)
) -> None:
    """Fail fast with a ValueError if `df` is missing any of `columns`."""
    if missing := find_missing_columns(df, columns):
        raise ValueError(f"missing required columns: {', '.join(missing)}")
