"""Intermediate tables in the cluster's shared scratch directory.

Results that are reused or that feed a loop are written as Parquet under
``spark.checkpoint.dir``. This makes them survive executor loss, truncates the lineage, and gives
downstream steps accurate size statistics and column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from boxsift.session import get_shuffle_partitions
from boxsift.sources.filesystem import resolve_path

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000
COMPRESSION_OPTIONS = {"compression": "zstd"}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="boxsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    root = _scope_folder.get() or _get_scratch_root(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory, and delete it on exit.

    DataFrames built inside the block must not be used after it.
    """
    scope_dir = new_scratch_path(spark, "scope")
    filesystem, path = resolve_path(spark, scope_dir)
    filesystem.mkdirs(path)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(path, True)


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write `df` to Parquet and return a scan of it. `compact` enables zstd, which pays off for large numeric tables."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**COMPRESSION_OPTIONS if compact else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, bucket_key: str) -> DataFrame:
    """Materialize `df` bucketed by `bucket_key`, so later aggregations and joins on that key avoid a shuffle.

    The write needs no shuffle either, and produces few files if each partition holds few keys.
    """
    spark = df.sparkSession
    table_name = f"boxsift_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "table")
    df.write.bucketBy(
        min(get_shuffle_partitions(spark), MAX_BUCKETS), bucket_key
    ).saveAsTable(table_name, "parquet", path=path)
    bucketed_df = spark.table(table_name)
    # A scan can only get bucketing metadata from the catalog. The table is external, so dropping it keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def numbered(df: DataFrame, name: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` with a unique ID column `name`, increasing in `order_by` order if given.

    Persisting the IDs keeps them stable when a downstream task is retried.
    """
    ordered_df = df.sort(*order_by) if order_by else df
    return materialize(ordered_df.withColumn(name, monotonically_increasing_id()))
