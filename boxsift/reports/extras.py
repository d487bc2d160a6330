"""Compare kept and removed boxes on the extra columns of their source files, such as a score or a class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from boxsift.functions.names import column_named
from boxsift.functions.numeric import finite_or_null
from boxsift.operators.joins import union_all
from boxsift.sources.columns import ORIGINAL_NAME_KEY

VALUE_TYPE = (
    "struct<column_name: string, data_type: string, value: string, number: double>"
)


def compare_extra_columns(flagged_dfs: Sequence[DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and the mean of finite values per recording, extra column and `is_removed`."""
    values = union_all(
        df.select("source", "is_removed", inline(_build_value_structs(df.schema)))
        for df in flagged_dfs
    )
    return values.groupBy("source", "column_name", "is_removed", "data_type").agg(
        count("*").alias("n_rows"),
        count_if(isnull("value")).alias("n_null"),
        count_distinct("value").alias("n_distinct"),
        avg(finite_or_null("number")).alias("mean_value"),
    )


def _build_value_structs(schema: StructType) -> Column:
    def build_struct(field: StructField) -> Column:
        value = column_named(field.name)
        data_type = field.dataType
        numeric_value = value if isinstance(data_type, NumericType) else lit(None)
        entries = (
            lit(field.metadata[ORIGINAL_NAME_KEY]),
            lit(data_type.simpleString()),
            _to_canonical_string(value, data_type),
            numeric_value,
        )
        return struct(*entries).cast(VALUE_TYPE)

    structs = [
        build_struct(field) for field in schema if ORIGINAL_NAME_KEY in field.metadata
    ]
    return array(*structs).cast(f"array<{VALUE_TYPE}>")


def _to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value so that only equal values share a string. NaN equals NaN, -0 equals 0 and null stays null."""
    match data_type:
        case FloatType() | DoubleType():
            return (value + 0.0).cast("string")
        case BinaryType():
            return F.hex(value)
        case TimestampType():
            return unix_micros(value).cast("string")
        case ArrayType():
            return to_json(
                transform(
                    value,
                    lambda item: _to_canonical_string(item, data_type.elementType),
                )
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return to_json(
                sort_array(
                    transform(
                        map_entries(value),
                        lambda item: _to_canonical_string(item, entry_type),
                    )
                )
            )
        case StructType():
            fields = array(
                *(
                    _to_canonical_string(value[field.name], field.dataType)
                    for field in data_type
                )
            )
            return when(value.isNotNull(), to_json(fields))
    return value.cast("string")
