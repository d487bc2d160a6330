"""Round-trip a source file's columns through Spark unchanged.

Source column names can collide, such as ``source``, or ``X`` alongside ``x``. These columns get a safe
internal name during processing, and the original name is stored in the column metadata.
"""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructType,
)

from boxsift.functions.names import column_named
from boxsift.operators.joins import union_all
from boxsift.schema import BOX_COLUMNS

ORIGINAL_NAME_KEY = "boxsift.name_in_file"
INTERNAL_PREFIX = "boxsift_"
# Columns that the cleaners add.
VERDICT_COLUMNS = (
    "is_removed",
    "copies",
    "diff",
    "is_new_group",
    "streak_id",
    "center_x",
    "center_y",
)

# Maps Arrow types that Spark does not support to the narrowest lossless supported type.
TYPE_PROMOTIONS = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
    pa.float16(): pa.float32(),
    pa.date64(): pa.date32(),
    pa.null(): pa.int32(),
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.large_binary(): pa.binary(),
    pa.binary_view(): pa.binary(),
}


def to_spark_compatible_type(
    kind: pa.DataType, keep_nanos: bool = False
) -> pa.DataType:
    """Return a Spark-compatible Arrow type that can represent every value of `kind`.

    Spark timestamps have microsecond precision; with `keep_nanos`, nanosecond timestamps map to int64 instead.
    """

    def convert_child(child: pa.DataType) -> pa.DataType:
        return to_spark_compatible_type(child, keep_nanos)

    match kind:
        case pa.BaseExtensionType():
            return convert_child(kind.storage_type)
        case pa.DictionaryType():
            return convert_child(kind.value_type)
        case pa.MapType():
            return pa.map_(convert_child(kind.key_type), convert_child(kind.item_type))
        case pa.ListType() | pa.LargeListType() | pa.FixedSizeListType():
            return pa.list_(convert_child(kind.value_type))
        case pa.StructType():
            return pa.struct(
                [(field.name, convert_child(field.type)) for field in kind]
            )
        case pa.TimestampType():
            return (
                pa.int64()
                if keep_nanos and kind.unit == "ns"
                else pa.timestamp("us", kind.tz and "UTC")
            )
        case pa.DurationType():
            return pa.int64()
        case pa.Time32Type() | pa.Time64Type():
            return pa.string()
        case _ if pa.types.is_decimal(kind):
            return (
                pa.decimal128(kind.precision, kind.scale)
                if kind.precision <= 38
                else pa.string()
            )
        case pa.FixedSizeBinaryType():
            return pa.binary()
    return TYPE_PROMOTIONS.get(kind, kind)


def to_internal_names(original_names: Iterable[str]) -> list[str]:
    """Return internal names for a file's extra columns, prefixing reserved or conflicting names with ``extra_``."""
    used_names = {*BOX_COLUMNS, *VERDICT_COLUMNS}
    internal_names = []
    for name in (
        re.sub(rf"(?i)^(?=_|{INTERNAL_PREFIX}|\Z)", "extra_", name)
        for name in original_names
    ):
        while name.lower() in used_names:
            name = f"extra_{name}"
        used_names.add(name.lower())
        internal_names.append(name)
    return internal_names


def to_output_names(schema: StructType) -> list[str]:
    """Return output column names, restoring the original names and prefixing other columns that collide with them."""
    original_to_internal = {
        field.metadata[ORIGINAL_NAME_KEY]: field.name
        for field in schema[::-1]
        if ORIGINAL_NAME_KEY in field.metadata
    }
    renames = {
        name: original
        for original, name in original_to_internal.items()
        if not original.lower().startswith(INTERNAL_PREFIX)
    }
    used_names = set(renames.values())
    return [
        renames.get(name, INTERNAL_PREFIX + name if name in used_names else name)
        for name in schema.names
    ]


def needs_case(kind: DataType) -> bool:
    """Return True if two output names differ only in case, including within nested columns."""
    match kind:
        case StructType():
            is_ambiguous = len(set(map(str.lower, to_output_names(kind)))) < len(kind)
            return is_ambiguous or any(needs_case(field.dataType) for field in kind)
        case ArrayType():
            return needs_case(kind.elementType)
        case MapType():
            return needs_case(kind.keyType) or needs_case(kind.valueType)
    return False


def is_schema_compatible(read_schema: StructType, file_schema: StructType) -> bool:
    """Return True if Spark can use `read_schema` to scan a file written with `file_schema`."""
    read_types = {
        name.lower(): field.dataType.simpleString()
        for name, field in zip(to_output_names(read_schema), read_schema)
    }
    file_types = (
        (name.lower(), field.dataType.simpleString())
        for name, field in zip(to_output_names(file_schema), file_schema)
    )
    return not needs_case(file_schema) and all(
        read_types.get(name, data_type) == data_type for name, data_type in file_types
    )


def pooled(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, casting a column to string if its types differ by more than numeric width."""

    def get_type_family(kind: DataType) -> str:
        if isinstance(kind, IntegralType):
            return "integer"
        return (
            "real" if isinstance(kind, FloatType | DoubleType) else kind.simpleString()
        )

    type_families: dict[str, set[str]] = {}
    for field in (field for df in dfs for field in df.schema):
        type_families.setdefault(field.name.lower(), set()).add(
            get_type_family(field.dataType)
        )
    conflicting = {
        name for name, families in type_families.items() if len(families) > 1
    }
    return union_all(
        df.withColumns(
            {
                name: column_named(name).cast("string")
                for name in df.columns
                if name.lower() in conflicting
            }
        )
        for df in dfs
    )
