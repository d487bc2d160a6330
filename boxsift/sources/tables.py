"""Parquet input that Spark can read natively: multi-recording tables and directories of same-schema files."""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.types import StructType

from boxsift.functions.names import matches_glob
from boxsift.schema import INDEX_COLUMNS, GEOMETRY_COLUMNS
from boxsift.sources.filesystem import exists


def read_pooled_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of a Parquet table with a `source` column, or None for other input such as a drop folder."""
    try:
        schema = spark.read.option("ignoreCorruptFiles", True).parquet(path).schema
    except AnalysisException as error:
        # Don't treat a table written by Spark as a drop folder, even if the file used for schema inference is corrupt.
        if error.getCondition() == "PATH_NOT_FOUND" or exists(
            spark, f"{path}/_SUCCESS"
        ):
            raise
        return None
    return schema if "source" in schema.names else None


def read_detections(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the boxes of recordings whose name matches `pattern` from a file, directory or glob.

    If the data has no `source` column, each ``.parquet`` file is one recording, named after the file,
    and other files are never opened. The schema is inferred from one file and applied to all. For per-file
    validation and schemas, as in the cleaning jobs, use `boxsift.sources.raw_files`.
    """
    if schema := read_pooled_schema(spark, path):
        boxes = spark.read.schema(schema).parquet(path)
    else:
        boxes = spark.read.parquet(
            path,
            pathGlobFilter=re.sub(r"[\\?\[\]{}]", r"\\\g<0>", pattern) + ".parquet",
        )
        # Spark URL-encodes the file name but leaves plus signs literal, so escape them before decoding.
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
        boxes = boxes.select(
            regexp_replace(file_name, r"\.parquet\z", "").alias("source"), "*"
        )
    target_types = (
        {"source": "string"}
        | dict.fromkeys(INDEX_COLUMNS, "bigint")
        | dict.fromkeys(GEOMETRY_COLUMNS, "double")
    )
    casts = {
        name: col(name).cast(target_types[name])
        for name, dtype in boxes.dtypes
        if target_types.get(name, dtype) != dtype
    }
    return select_recordings(boxes.withColumns(casts), pattern)


def select_recordings(df: DataFrame, pattern: str) -> DataFrame:
    """Filter to recordings whose full name matches `pattern`, where ``*`` is a wildcard."""
    return df if pattern == "*" else df.filter(matches_glob("source", pattern))


@dataclass(frozen=True)
class Tables:
    """Reads input tables from a data directory that stores each as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    @property
    def detections(self) -> DataFrame:
        """Detections for all recordings, with one row per box and frame."""
        return read_detections(self.spark, self.path("detections"))

    @property
    def redetections(self) -> DataFrame:
        """Detections from a second detector run on a subset of the recordings."""
        return read_detections(self.spark, self.path("redetections"))

    @property
    def raw_files(self) -> DataFrame:
        """A drop folder as a table: one row per file, with its binary content."""
        return self.spark.read.parquet(self.path("raw_files"))

    @property
    def recordings(self) -> DataFrame:
        """The video catalogue."""
        return self.spark.read.parquet(self.path("recordings"))

    @property
    def cameras(self) -> DataFrame:
        """The registered cameras and their cleaning settings."""
        return self.spark.read.parquet(self.path("cameras"))

    @property
    def box_reviews(self) -> DataFrame:
        """Manual review verdicts for individual boxes."""
        return self.spark.read.parquet(self.path("box_reviews"))
