"""Plain Parquet tables in which later runs overwrite entire recordings.

A run first records each recording's placement (its target partition directory). Dynamic partition overwrite
then replaces only those partitions, and the manifest is committed last. Retrying a failed run repairs its partial
output. If there is nothing to overwrite yet, tasks write per-recording partitions directly.

A partition that a run leaves with no rows is not overwritten, and is deleted only if the current process
wrote it. Partitions written by an earlier process are left for the owner to delete; `stale_folders` lists them.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from boxsift.functions.names import folder_name
from boxsift.functions.numeric import floor_div
from boxsift.operators import joins
from boxsift.operators.joins import (
    exclude_recordings,
    lookup,
    filter_recordings,
    union_all,
)
from boxsift.schema import FRAME_KEY
from boxsift.session import (
    default_setting,
    setting,
    get_shuffle_partitions,
    run_concurrently,
)
from boxsift.sources.columns import (
    INTERNAL_PREFIX,
    is_schema_compatible,
    needs_case,
    pooled,
    to_output_names,
)
from boxsift.sources.filesystem import exists, resolve_path
from boxsift.sources.runs import RunManifest, RunLog, read_folders
from boxsift.sources.small_files import can_write_directly, write_directly
from boxsift.workspace import COMPRESSION_OPTIONS, materialize, new_scratch_path

logger = logging.getLogger(__name__)

REPORT_TABLE = "report"
PLACEMENTS_TABLE = "placements"
PLACEMENT_SCHEMA = "source string, table string, folder string, schema string"
FRAMES_PER_RANGE = 32_768
N_BUCKETS = 64
# Spark assumes an open cost of 4 MB per file, so it would otherwise launch a task for every few clips.
READERS_PER_CORE = 4
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Other readers interpret Spark's default timestamp encoding as timezone-naive.
MICROS_TIMESTAMP_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# With co-located rows, each task sorts its whole input split, which is 20 times larger in memory than on disk.
SMALL_SPLITS_CONF = ("spark.sql.files.maxPartitionBytes", "16m")
# On a local mount, Hadoop's checksum files would double the small-file count; Parquet already has checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Runs committed by the current process.
_own_runs: set[str] = set()


@dataclass(frozen=True)
class PartitionLayout:
    """Defines the partition `columns` of a store's tables. Each recording belongs to a single partition.

    If `of_source` is set, the single partition column is derived from the recording name and hidden from readers.
    """

    columns: Sequence[str]
    of_source: Callable[[Column], Column] | None = None
    shares_folders: bool = True

    def place(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column, if any."""
        return (
            df.withColumn(self.columns[0], self.of_source(F.col("source")))
            if self.of_source
            else df
        )

    def hide(self, df: DataFrame) -> DataFrame:
        """Drop the derived partition column, if any."""
        return df.drop(*self.columns) if self.of_source else df

    def folder(self) -> Column:
        """Build a row's partition path, relative to the table root, from its partition columns."""
        string_cols = {name: F.col(name).cast("string") for name in self.columns}
        values = {
            name: when(col != "", col).otherwise(NULL_PARTITION)
            for name, col in string_cols.items()
        }
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )


PER_RECORDING_LAYOUT = PartitionLayout(
    [f"{INTERNAL_PREFIX}recording"], folder_name, shares_folders=False
)
BUCKETED_LAYOUT = PartitionLayout(
    [f"{INTERNAL_PREFIX}bucket"], lambda source: pmod(xxhash64(source), lit(N_BUCKETS))
)


@dataclass(frozen=True)
class TablePart:
    """Rows to write to a table and the `recordings` they belong to, which also include the layout's columns.

    `is_gathered` means each clip's rows are already co-located in one Spark partition. `is_stored` means they
    are read from a materialized intermediate table, in deterministic order.
    """

    table: str
    rows: DataFrame
    recordings: DataFrame
    is_gathered: bool = False
    is_stored: bool = False


class RecordingStore:
    """Stores box tables and a report of the recordings each run processed. Assumes a single writer.

    In every table it writes, a run overwrites each recording that it reports with a `status` other than "error".
    Failed and unreported recordings keep their previous output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: PartitionLayout = BUCKETED_LAYOUT,
        locations: Mapping[str, str] | None = None,
    ):
        self.log = RunLog(spark, root, locations)
        self.layout = layout

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "output"))

    def is_new(self) -> bool:
        """Return True if no run has been committed yet."""
        return not self._numbers()

    def publish(
        self, parts: Sequence[TablePart], report: DataFrame, **extra_tables: DataFrame
    ) -> DataFrame:
        """Write and commit a run, then return its stored report: one row per `source`, with a `status`.

        Parts of the same table may have different columns. `extra_tables` are stored alongside the run.
        """
        spark = parts[0].rows.sparkSession
        tables = list(dict.fromkeys(part.table for part in parts))
        replaced_sources = report.filter(F.col("status") != "error").select("source")
        is_rerun = bool(self._attempts())
        if self.layout.shares_folders:
            parts = [
                self._with_neighbours(
                    [part for part in parts if part.table == name], replaced_sources
                )
                for name in tables
            ]
        add_partition_col = self.layout.place
        parts = [
            replace(
                part,
                rows=add_partition_col(part.rows),
                recordings=add_partition_col(part.recordings),
            )
            for part in parts
        ]
        with self.log.new_run(self.log.last_number() + 1) as run, default_setting(
            spark, *SMALL_SPLITS_CONF
        ):
            self.log.write(
                run,
                PLACEMENTS_TABLE,
                self._placements(run, parts, replaced_sources, tables),
            )
            log_writes = [
                partial(self.log.write, run, name, df)
                for name, df in {REPORT_TABLE: report, **extra_tables}.items()
            ]
            with _case_sensitive_if_needed(
                spark, *(part.rows.schema for part in parts)
            ), default_setting(spark, *MICROS_TIMESTAMP_CONF):
                run_concurrently(
                    spark,
                    [*(partial(self._overwrite, part) for part in parts), *log_writes],
                )
        _own_runs.add(run.folder.removeprefix("run="))
        if is_rerun:
            self._clear_own(
                self._vacated(filter_recordings(self._ever_placed(), replaced_sources))
            )
        return self.latest(REPORT_TABLE)

    def latest(self, name: str) -> DataFrame:
        """Read the report or an extra table from the latest run."""
        return self.log.scan(name, self._numbers()[-1:]).drop("run_no")

    def history(self) -> DataFrame:
        """Read the reports of all committed runs, with a `run_no` column."""
        return self.log.scan(REPORT_TABLE, self._numbers())

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows, merging the schemas of all its `parts`."""
        return pooled(self.parts(table))

    def parts(self, table: str) -> list[DataFrame]:
        """Read a table's current rows exactly as written, returning one DataFrame per schema.

        Unlike a plain Parquet read, this skips stale partitions and those written only by an uncommitted run.
        """
        schemas = {
            name: StructType.fromJson(json.loads(schema_json))
            for run_number in self._numbers()
            for name, schema_json in self.log.manifest(run_number).schemas.items()
            if name.startswith(f"{table}/")
        }
        if not schemas:
            raise FileNotFoundError(
                f"no run has finished writing {self.log.location(table)}"
            )
        if len(schemas) == len(self._attempts()) == 1:
            return [self.layout.hide(self._scan(table, *schemas.values(), lit(True)))]
        placements = materialize(self._live().filter(F.col("table") == table))
        active_schemas = (
            sorted(
                row.schema for row in placements.select("schema").distinct().collect()
            )
            or list(schemas)[-1:]
        )
        return [
            self._part(table, name, schemas, placements.filter(F.col("schema") == name))
            for name in active_schemas
        ]

    def stale_folders(self) -> list[str]:
        """List partition directories with no current rows. Plain Parquet readers see them until they are deleted."""
        return sorted(self._vacated(self._ever_placed()))

    def _numbers(self) -> range:
        return range(1, self.log.last_number() + 1)

    def _attempts(self) -> list[str]:
        return self.log.folders(PLACEMENTS_TABLE)

    def _ever_placed(self) -> DataFrame:
        """Read the placements of all runs, including uncommitted ones, with a `run` column."""
        return self.log.spark.read.schema(f"{PLACEMENT_SCHEMA}, run string").parquet(
            self.log.location(PLACEMENTS_TABLE)
        )

    def _live(self) -> DataFrame:
        """Return the current `folder` and `schema` for each (table, recording) pair that has rows."""
        grouped = self.log.scan(PLACEMENTS_TABLE, self._numbers()).groupBy(
            "table", "source"
        )
        latest = grouped.agg(
            F.max(struct("run_no", "folder", "schema")).alias("latest")
        )
        return latest.select(
            "table", "source", "latest.folder", "latest.schema"
        ).filter(isnotnull("folder"))

    def _placements(
        self,
        run: RunManifest,
        parts: Sequence[TablePart],
        replaced_sources: DataFrame,
        tables: list[str],
    ) -> DataFrame:
        """Build the run's placements. A row with a null folder is a tombstone for the recording's previous rows."""
        placements = []
        for part in parts:
            schema_json = part.rows.schema.toNullable().json()
            schema_name = (
                f"{part.table}/{hashlib.sha256(schema_json.encode()).hexdigest()[:16]}"
            )
            run.schemas[schema_name] = schema_json
            placement_cols = {
                "table": lit(part.table),
                "folder": self.layout.folder(),
                "schema": lit(schema_name),
            }
            placements.append(
                part.recordings.withColumns(placement_cols).select(
                    "source", *placement_cols
                )
            )
        return union_all(
            [*placements, replaced_sources.withColumn("table", explode(lit(tables)))]
        )

    def _with_neighbours(
        self, parts: Sequence[TablePart], replaced_sources: DataFrame
    ) -> TablePart:
        """Merge the parts into one, adding the unchanged recordings of every partition that gains or loses rows."""
        table = parts[0].table
        df = pooled([part.rows for part in parts])
        columns = ["source", *self.layout.columns]
        recordings = union_all(
            self.layout.place(part.recordings).select(columns) for part in parts
        )
        is_colocated = all(part.is_gathered for part in parts)
        if self.is_new():
            return TablePart(table, df, recordings, is_colocated)
        previous_folders = filter_recordings(
            self._live().filter(F.col("table") == table), replaced_sources
        ).select("folder")
        affected_folders = [
            row.folder
            for row in previous_folders.union(recordings.select(self.layout.folder()))
            .distinct()
            .collect()
        ]
        affected_df = self.layout.place(self.read(table)).filter(
            self.layout.folder().isin(affected_folders)
        )
        unchanged_df = materialize(exclude_recordings(affected_df, replaced_sources))
        all_recordings = recordings.union(unchanged_df.select(columns).distinct())
        return TablePart(
            table,
            pooled([df, self.layout.hide(unchanged_df)]),
            all_recordings,
            is_colocated,
        )

    def _overwrite(self, part: TablePart) -> None:
        """Overwrite the part's partitions, sending clips that share a directory to the same task.

        Long recordings are distributed by frame range. Rebalancing also splits any range still too large for a task.
        """
        layout = self.layout
        range_col = f"{INTERNAL_PREFIX}stretch"
        location = self.log.location(part.table)
        supports_direct_write = (
            part.is_gathered and part.is_stored and not layout.shares_folders
        )
        if (
            supports_direct_write
            and not _has_custom_write_format(self.log.spark)
            and can_write_directly(part.rows, location)
        ):
            with_folder_df = layout.hide(
                part.rows.withColumn(f"{INTERNAL_PREFIX}folder", layout.folder())
            )
            write_directly(
                with_folder_df, to_output_names(layout.hide(part.rows).schema), location
            )
            return
        df, shuffle_keys = (
            (part.rows, layout.columns)
            if layout.shares_folders
            else (layout.hide(part.rows), ["source"])
        )
        with_range_df = df.withColumn(
            range_col, coalesce(floor_div(F.col("frame"), FRAMES_PER_RANGE), lit(0))
        )
        colocated_df = layout.place(
            df
            if part.is_gathered
            else with_range_df.hint("rebalance", *shuffle_keys, range_col).drop(
                range_col
            )
        )
        output_df = colocated_df.sortWithinPartitions(*layout.columns, *FRAME_KEY).toDF(
            *to_output_names(colocated_df.schema)
        )
        codec_options = (
            {} if _has_custom_write_format(self.log.spark) else COMPRESSION_OPTIONS
        )
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", **codec_options, **NO_CHECKSUM_OPTIONS
        )
        writer.parquet(location, "overwrite", list(layout.columns))

    def _scan(
        self, table: str, schema: StructType, partition_filter: Column
    ) -> DataFrame:
        physical_schema = StructType()
        for name, field in zip(to_output_names(schema), schema):
            physical_schema.add(name, field.dataType, metadata=field.metadata)
        with _case_sensitive_if_needed(self.log.spark, schema):
            stored_df = read_folders(
                self.log.spark, self.log.location(table), physical_schema
            )
            df = stored_df.toDF(*schema.names).filter(partition_filter)
            if not self.layout.shares_folders:
                n_cores = self.log.spark.sparkContext.defaultParallelism
                df = df.coalesce(
                    max(
                        get_shuffle_partitions(self.log.spark),
                        READERS_PER_CORE * n_cores,
                    )
                )
            # A scan uses the case-sensitivity setting in effect at execution time, so materialize while it is set.
            return materialize(df) if needs_case(schema) else df

    def _part(
        self,
        table: str,
        name: str,
        schemas: Mapping[str, StructType],
        placements: DataFrame,
    ) -> DataFrame:
        """Read the rows of the given current `placements` without opening files incompatible with schema `name`."""
        folder = self.layout.folder()
        folders = placements.select("folder").distinct()
        folder_names = [row.folder for row in folders.take(joins.MAX_ISIN_VALUES + 1)]
        if len(folder_names) <= joins.MAX_ISIN_VALUES:
            partition_filter = folder.isin(folder_names)
        else:
            compatible_schemas = [
                other
                for other, schema in schemas.items()
                if is_schema_compatible(schemas[name], schema)
            ]
            incompatible_df = self._ever_placed().filter(
                (F.col("table") == table)
                & ~F.col("schema").isin(name, *compatible_schemas)
            )
            partition_filter = ~folder.isin(
                [
                    row.folder
                    for row in incompatible_df.select("folder")
                    .subtract(folders)
                    .collect()
                ]
            )
        df = self._scan(table, schemas[name], partition_filter)
        join_keys = {"folder": folder}
        if self.layout.shares_folders:
            join_keys["source"] = F.col("source")
        elif len(folder_names) <= joins.MAX_ISIN_VALUES:
            return self.layout.hide(df)
        return self.layout.hide(
            lookup(df, placements.select(*join_keys), join_keys, "left_semi")
        )

    def _vacated(self, placements: DataFrame) -> dict[str, str]:
        """Map each stale directory in `placements` that still exists to the last `run` that used it."""
        last_runs = (
            placements.filter(isnotnull("folder"))
            .groupBy("table", "folder")
            .agg(F.max("run"))
        )
        stale_df = (
            last_runs
            if self.is_new()
            else last_runs.join(self._live(), ["table", "folder"], "left_anti")
        )
        paths = (
            (f"{self.log.location(table)}/{folder}", run)
            for table, folder, run in stale_df.toLocalIterator()
        )
        return {path: run for path, run in paths if exists(self.log.spark, path)}

    def _clear_own(self, stale_paths: Mapping[str, str]) -> None:
        unowned_paths = [
            path for path, run in stale_paths.items() if run not in _own_runs
        ]
        if unowned_paths:
            logger.warning(
                "%d folders of earlier runs are stale and should be deleted: %s",
                len(unowned_paths),
                unowned_paths[:5],
            )
        for owned_path in stale_paths.keys() - unowned_paths:
            filesystem, path = resolve_path(self.log.spark, owned_path)
            filesystem.delete(path, True)


class CleaningOutput(RecordingStore):
    """Stores the cleaned and removed tables, each with one partition per recording that has rows in it.

    With `pooled`, recordings are bucketed into large shared files instead, which suits runs over millions of clips.
    They then also share one schema, and a rerun rewrites every file that contains its recordings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cleaned: str | None = None,
        removed: str | None = None,
        pooled: bool = False,
    ):
        locations = {
            "cleaned": cleaned or f"{root}/cleaned",
            "removed": removed or f"{root}/removed",
        }
        super().__init__(
            spark, root, BUCKETED_LAYOUT if pooled else PER_RECORDING_LAYOUT, locations
        )

    def cleaned(self) -> DataFrame:
        """Read the boxes in the cleaned table."""
        return self.read("cleaned")

    def removed(self) -> DataFrame:
        """Read the boxes in the removed table."""
        return self.read("removed")

    def marked_parts(self) -> list[DataFrame]:
        """Return the `parts` of both tables, with an `is_removed` flag identifying the table of origin."""
        flag_by_table = {"removed": lit(True), "cleaned": lit(False)}
        return [
            part.withColumn("is_removed", flag)
            for name, flag in flag_by_table.items()
            for part in self.parts(name)
        ]

    def boxes(self) -> DataFrame:
        """Read the boxes in both tables, with an `is_removed` flag."""
        return pooled(self.marked_parts())


def _has_custom_write_format(spark: SparkSession) -> bool:
    """Return True if the user has configured a Parquet compression codec or a different timestamp encoding."""
    return (
        spark.conf.get(CODEC_SETTING, None) is not None
        or spark.conf.get(*MICROS_TIMESTAMP_CONF) != MICROS_TIMESTAMP_CONF[1]
    )


def _case_sensitive_if_needed(
    spark: SparkSession, *schemas: StructType
) -> AbstractContextManager:
    return (
        setting(spark, "spark.sql.caseSensitive", True)
        if any(map(needs_case, schemas))
        else nullcontext()
    )
