"""Enrich rows with recording and camera metadata from the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from boxsift.functions.geometry import Region
from boxsift.operators.joins import lookup
from boxsift.schema import IMAGE_WIDTH

DEFAULT_STREAK_SETTINGS = {"grid_size": 20, "max_gap": 20}
DEFAULT_ROI = {"roi_top": 0, "roi_left": 0, "roi_right": IMAGE_WIDTH}
CAMERA_SETTINGS = (*DEFAULT_STREAK_SETTINGS, *DEFAULT_ROI)


def with_camera(df: DataFrame, recordings: DataFrame, *columns: str) -> DataFrame:
    """Add `camera_id` and any extra `columns` from each row's recording, or nulls if no recording matches."""
    return lookup(df, recordings.select("source", "camera_id", *columns), ["source"])


def with_known_camera(df: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add `camera_id` from each row's recording and drop rows where it is null."""
    return with_camera(df, recordings).filter(isnotnull("camera_id"))


def with_camera_settings(
    df: DataFrame, recordings: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Add `camera_id` and the camera's settings, using defaults for missing or invalid settings."""
    settings_by_source = lookup(
        recordings.select("source", "camera_id"),
        cameras.select("camera_id", *CAMERA_SETTINGS),
        ["camera_id"],
    )
    streak_cols = {
        name: when(col(name) > 0, col(name)).otherwise(value)
        for name, value in DEFAULT_STREAK_SETTINGS.items()
    }
    roi_cols = {name: coalesce(name, lit(value)) for name, value in DEFAULT_ROI.items()}
    return lookup(df, settings_by_source, ["source"]).withColumns(
        streak_cols | roi_cols
    )


def camera_region() -> Region:
    """Return the region of interest defined by the columns that `with_camera_settings` adds."""
    return Region(col("roi_top"), col("roi_left"), col("roi_right"))
