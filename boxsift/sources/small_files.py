"""Direct writer for new tables with many small Parquet files on a locally mounted filesystem.

On such filesystems, Hadoop spawns a process per file and directory to set permissions, and the driver then moves
the directories into place sequentially. With one directory per recording, this takes longer than the cleaning itself.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from boxsift.sources.filesystem import list_names, resolve_path
from boxsift.workspace import COMPRESSION_OPTIONS

BYTES_PER_CHUNK = 64 * 2**20
# Types that Arrow and Spark write to Parquet identically.
PRIMITIVE_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "timestamp",
}


def can_write_directly(df: DataFrame, location: str) -> bool:
    """Return True if all columns have primitive types and `location` is locally mounted and has no data to overwrite."""
    filesystem, _ = resolve_path(df.sparkSession, location)
    all_primitive = all(dtype in PRIMITIVE_TYPES for _, dtype in df.dtypes)
    return (
        all_primitive
        and filesystem.getUri().getScheme() == "file"
        and not list_names(df.sparkSession, location)
    )


def write_directly(df: DataFrame, column_names: Sequence[str], location: str) -> None:
    """Write each row to the subdirectory named by its last column, storing the other columns as `column_names`.

    `df` must be read from a materialized table so that task retries produce the same files. Each file is sorted
    by frame and written atomically.
    """
    filesystem, path = resolve_path(df.sparkSession, location)
    filesystem.mkdirs(path)
    root = filesystem.makeQualified(path).toUri().getPath()
    frame_col_index = df.columns.index("frame")
    string_columns = [
        name for name, (_, dtype) in zip(column_names, df.dtypes) if dtype == "string"
    ]
    options = {
        "use_dictionary": string_columns,
        "store_schema": False,
        "write_page_checksum": True,
        **COMPRESSION_OPTIONS,
    }

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffer_bytes := buffer_bytes + batch.nbytes) >= BYTES_PER_CHUNK:
                yield pa.Table.from_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for chunk_index, chunk in enumerate(iter_chunks(batches)):
            folders = chunk.columns[-1].combine_chunks().dictionary_encode()
            sort_keys = pa.table(
                {
                    "folder": folders.indices,
                    "frame": chunk[frame_col_index],
                    "row": np.arange(len(chunk)),
                }
            )
            sort_indices = sort_keys.sort_by(
                [("folder", "ascending"), ("frame", "ascending")],
                null_placement="at_start",
            )["row"]
            sorted_chunk = pa.table(chunk.columns[:-1], list(column_names)).take(
                sort_indices
            )
            row_counts = np.bincount(folders.indices)
            file_name = f"part-{task.partitionId():05d}-{chunk_index:03d}.parquet"
            for folder, end, row_count in zip(
                folders.dictionary.to_pylist(), row_counts.cumsum(), row_counts
            ):
                os.makedirs(f"{root}/{folder}", exist_ok=True)
                temp_path = f"{root}/{folder}/.{file_name}.{task.taskAttemptId()}.draft"
                pq.write_table(
                    sorted_chunk.slice(end - row_count, row_count), temp_path, **options
                )
                os.replace(temp_path, f"{root}/{folder}/{file_name}")
        yield from ()

    df.toDF(*(f"column_{index}" for index in range(len(df.columns)))).mapInArrow(
        write_partition, "nothing int"
    ).collect()
