"""Join utilities that handle skewed keys."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from boxsift.functions.names import column_named
from boxsift.operators.shards import SHARD, replicate_to_shards, shard_count
from boxsift.session import get_shuffle_partitions
from boxsift.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.boxsift.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.boxsift.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 48 * 2**20
DEFAULT_HOT_KEY_ROWS = 20_000
MAX_SALTED_KEYS = 1000
MAX_ISIN_VALUES = 500

Keys = Sequence[str] | Mapping[str, Column]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    where: Column | None = None,
    sizes: DataFrame | None = None,
    frames: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table with few rows per key. See `salted_join` for the arguments.

    `table` is scanned to estimate its size, so it should be materialized; `rows` is not evaluated. A table within
    ``spark.boxsift.broadcastBytes`` is broadcast, which avoids shuffling `rows`. A larger table uses a shuffle
    hash join, or a sort-merge join if its size per partition also exceeds the limit.

    `frames` gives the first and last frame that a table row can match. If it is provided and `rows` is already
    partitioned by shard, only the table is shuffled.
    """
    size = size_in_bytes(table)
    limit = broadcast_limit(table)
    if size <= limit:
        return _join(rows, broadcast(table), _key_expressions(on), how, where)
    if frames and (n_shards := shard_count(rows)):
        return join_in_shards(
            rows, replicate_to_shards(table, n_shards, *frames), on, how, where
        )
    join_hint = (
        "shuffle_hash"
        if size <= limit * get_shuffle_partitions(rows.sparkSession)
        else "merge"
    )
    return salted_join(rows, table, on, how, where, sizes, join_hint)


def join_in_shards(
    rows: DataFrame, table: DataFrame, on: Keys, how: str, where: Column | None = None
) -> DataFrame:
    """Like `lookup`, but for inputs that are already co-partitioned by shard, so neither is shuffled."""
    table_shard = f"{SHARD}_of_table"
    same_shard = col(SHARD) == col(table_shard)
    build_side = table.withColumnRenamed(SHARD, table_shard).hint("shuffle_hash")
    joined = _join(
        rows,
        build_side,
        _key_expressions(on),
        how,
        same_shard if where is None else same_shard & where,
    )
    return (
        joined.drop(SHARD).withColumnRenamed(table_shard, SHARD)
        if how == "right"
        else joined.drop(table_shard)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    where: Column | None = None,
    sizes: DataFrame | None = None,
    join_hint: str = "merge",
) -> DataFrame:
    """Join `rows` to `table`, salting the hot keys of `rows` to spread them across tasks.

    `on` lists the shared join keys, or maps the table's key columns to expressions over `rows`.
    Key comparison is null-safe. `where` is an additional join condition, and `how` is inner, left,
    left_semi or left_anti. The result has the columns of `rows`, then the table's non-key columns.
    The explicit `join_hint` prevents Spark from broadcasting a side based only on a size estimate.

    `sizes` is a summary of `rows` that is cheap to read, with the table's key columns and `n_boxes`. It is used
    to detect the hot keys to salt. Any remaining skew is handled by adaptive query execution, which can always
    split partitions here because no upstream or downstream step shares the join's partitioning.
    """
    keys = _key_expressions(on)
    n_salts = get_shuffle_partitions(rows.sparkSession)
    key_types = [field.dataType for field in rows.select(*keys.values()).schema]
    key_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in zip(keys, key_types))
    )
    if sizes is not None and (hot_hashes := _find_hot_key_hashes(sizes, key_hash)):
        # Unlike a random salt, this one is deterministic across task retries. The partition ID
        # spreads out duplicate rows, which a content hash alone cannot do.
        salt = pmod(_content_hash(rows) + spark_partition_id(), lit(n_salts)).cast(
            "int"
        )
        max_salt = when(key_hash.isin(hot_hashes), n_salts - 1).otherwise(0)
        rows = rows.withColumn(
            "_salt", when(xxhash64(*keys.values()).isin(hot_hashes), salt).otherwise(0)
        )
        table = table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        keys["_salt"] = col("_salt")
    return _join(rows, table.hint(join_hint), keys, how, where).drop("_salt")


def broadcast_limit(table: DataFrame) -> int:
    """Return the broadcast threshold in bytes configured for the table's session."""
    return _get_int_setting(table, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES)


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size with a single pass over its variable-width columns."""
    row_size = sum(
        _value_size(column_named(field.name), field.dataType) for field in table.schema
    )
    return table.agg(F.sum(lit(row_size))).first()[0] or 0


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is within the threshold, otherwise a sort-merge join."""
    return (
        broadcast(table)
        if size_in_bytes(table) <= broadcast_limit(table)
        else table.hint("merge")
    )


def filter_recordings(rows: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the rows whose `source` is in `recordings`."""
    return _filter_by_source(rows, recordings, wanted=True)


def exclude_recordings(rows: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the rows whose `source` is not in `recordings`."""
    return _filter_by_source(rows, recordings, wanted=False)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _filter_by_source(
    rows: DataFrame, recordings: DataFrame, wanted: bool
) -> DataFrame:
    """Filter by `source`, using `isin` for short lists to allow predicate pushdown and a join otherwise."""
    sources = [
        row.source for row in recordings.select("source").take(MAX_ISIN_VALUES + 1)
    ]
    if len(sources) > MAX_ISIN_VALUES:
        return lookup(
            rows,
            materialize(recordings.select("source")),
            ["source"],
            "left_semi" if wanted else "left_anti",
        )
    is_listed = col("source").isin(sources)
    return rows.filter(is_listed if wanted else ~is_listed)


def _get_int_setting(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))


def _value_size(value: Column, dtype: DataType) -> Column | int:
    match dtype:
        case StringType() | BinaryType():
            payload_size = octet_length(value)
        case StructType():
            return sum(
                (_value_size(value[field.name], field.dataType) for field in dtype), 16
            )
        case ArrayType():
            header_size = lit(8).cast("long")
            payload_size = aggregate(
                value,
                header_size,
                lambda acc, item: acc + _value_size(item, dtype.elementType),
            )
        case MapType() | VariantType():
            payload_size = 8 * octet_length(to_json(value)).cast("long")
        case _:
            return 8
    return 8 + coalesce(payload_size, lit(0)).cast("long")


def _key_expressions(on: Keys) -> dict[str, Column]:
    return dict(on) if isinstance(on, Mapping) else {name: col(name) for name in on}


def _content_hash(rows: DataFrame) -> Column:
    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.hash(*map(column_named, hashable_columns)).cast("long")


def _find_hot_key_hashes(sizes: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the keys to salt. Any omitted key is below the threshold or has under 0.1% of the rows."""
    totals = sizes.groupBy(key_hash.alias("key_hash")).agg(
        F.sum("n_boxes").alias("total")
    )
    hot_keys = totals.filter(
        col("total")
        >= _get_int_setting(sizes, HOT_KEY_ROWS_SETTING, DEFAULT_HOT_KEY_ROWS)
    )
    return [
        row.key_hash for row in hot_keys.orderBy(desc("total")).take(MAX_SALTED_KEYS)
    ]


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: dict[str, Column],
    how: str,
    where: Column | None,
) -> DataFrame:
    left_keys, right_keys = (
        {name: f"_{side}_{name}" for name in keys} for side in ("left", "right")
    )
    # Project the join keys to columns first. A null-safe comparison would generate code for each expression
    # twice, and chaining a few such joins would produce a method too large for the JVM to compile.
    keyed = rows.withColumns({left_keys[name]: expr for name, expr in keys.items()})
    conditions = [
        col(left_keys[name]).eqNullSafe(col(right_keys[name])) for name in keys
    ]
    if where is not None:
        conditions.append(where)
    joined = keyed.join(
        table.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*left_keys.values(), *right_keys.values())
