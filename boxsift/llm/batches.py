"""Running NumPy and tokenizer code over Arrow batches of bounded size."""

import pickle
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
SLICE_BYTES = 384 * 2**10


def whole_text(name: str = "text") -> Column:
    """A text column as valid UTF-8, with the empty text for null."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """A name for a helper column that no input has."""
    return f"_{uuid.uuid4().hex}"


def transform_preserving_columns(
    rows: DataFrame, used: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return the columns of `rows`. Those not `used` are hidden from it, so none is replaced."""
    aliases = [name if name in used else temp_column_name() for name in rows.columns]
    return transform(rows.toDF(*aliases)).select(*aliases).toDF(*rows.columns)


def use_small_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small, unless the user has chosen a size: a byte of text takes dozens to process."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Hand freed memory back to the system. Python workers outlive a stage, and would keep the peak of each."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def annotate(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    columns: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add `columns`, given as DDL, whose values `compute` derives from one Arrow array per input.

    Only the inputs travel to Python, so the other columns may have any name and type. `compute` gets
    about `slice_bytes` at a time, which keeps its temporary arrays small and in the processor's cache.
    """
    use_small_batches(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    def run_slice(*arrays: pa.Array) -> pa.Array:
        results = (
            values if isinstance(values, pa.Array) else pa.array(values)
            for values in compute(*arrays)
        )
        typed = [
            values.cast(field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed, fields=fields)

    def run(*arrays: pa.Array) -> pa.Array:
        release_memory()
        parts = _slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [run_slice(*(array[part] for array in arrays)) for part in parts]
        )

    run.__name__ = compute.__name__
    # The mark keeps the optimizer from calling the function a second time for a filter on its result.
    result = arrow_udf(run, schema).asNondeterministic()(*inputs)
    name = temp_column_name()
    return (
        rows.withColumn(name, result)
        .withColumns({field: col(name)[field] for field in schema.names})
        .drop(name)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of fixed size. Each Python worker unpacks it once, and needs no copy of this package."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


def _slices(values: pa.Array, n_bytes: int) -> list[slice]:
    n_rows = max(1, len(values) * n_bytes // max(values.nbytes, 1))
    return [
        slice(start, start + n_rows) for start in range(0, max(len(values), 1), n_rows)
    ]


class _Pickled:
    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)
