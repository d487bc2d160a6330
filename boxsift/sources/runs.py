"""Append-only output that is written in runs, each committed atomically.

A run writes plain Parquet to a new ``run=<number>-<token>`` directory in each table, then commits by
creating a small manifest. Readers rely on the manifests, so a run that fails midway has no visible effect,
a commit can span multiple tables, and existing data is never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from boxsift.functions.names import column_named
from boxsift.session import default_setting
from boxsift.sources.columns import pooled
from boxsift.sources.filesystem import create_text_atomically, list_names, read_text

# By default, partition discovery launches one task per recording, which takes longer than reading the table.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_folders(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    folders: Sequence[str] = ("",),
) -> DataFrame:
    """Read some or all directories of a Parquet table, including any partition columns in `schema`."""
    reader = spark.read.schema(schema).option("basePath", table_path)
    with default_setting(
        spark, LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
    ):
        return reader.parquet(*(f"{table_path}/{folder}" for folder in folders)).select(
            *map(column_named, schema.names)
        )


@dataclass(frozen=True)
class RunManifest:
    """Metadata for a run: its 1-based number, its directory name and the schema of each table it wrote."""

    number: int
    folder: str
    schemas: dict[str, str] = field(default_factory=dict)


class RunLog:
    """Commit log for the runs of one output. Assumes a single writer at a time.

    Tables are stored under `root` unless `locations` overrides their paths.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root
        self._locations = dict(locations or {})
        self._manifests: dict[int, RunManifest] = {}

    def location(self, table: str) -> str:
        """Return the directory that contains a table's runs."""
        return self._locations.get(table, f"{self.root}/{table}")

    def last_number(self) -> int:
        """Return the latest committed run number, or 0 if there is none."""
        file_names = list_names(self.spark, f"{self.root}/_runs")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def folders(self, table: str) -> list[str]:
        """List a table's run directories, including uncommitted ones."""
        return [
            name
            for name in list_names(self.spark, self.location(table))
            if name.startswith("run=")
        ]

    def manifest(self, run_number: int) -> RunManifest:
        """Return the manifest of a committed run."""
        if run_number not in self._manifests:
            self._manifests[run_number] = RunManifest(
                **json.loads(read_text(self.spark, self._manifest_path(run_number)))
            )
        return self._manifests[run_number]

    @contextmanager
    def new_run(self, run_number: int) -> Iterator[RunManifest]:
        """Start a run and commit it only if the block exits without an exception."""
        run = RunManifest(run_number, f"run={run_number:08d}-{uuid.uuid4().hex[:12]}")
        yield run
        create_text_atomically(
            self.spark, self._manifest_path(run_number), json.dumps(asdict(run))
        )

    def write(
        self,
        run: RunManifest,
        table: str,
        df: DataFrame,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Write a run's rows to a table and record their schema in the manifest."""
        df.write.options(**options or {}).parquet(
            f"{self.location(table)}/{run.folder}"
        )
        run.schemas[table] = df.schema.json()

    def scan(self, table: str, run_numbers: Iterable[int]) -> DataFrame:
        """Read the rows that the given runs wrote to a table, adding a `run_no` column."""
        folders_by_schema: dict[str, list[str]] = {}
        for run in map(self.manifest, run_numbers):
            folders_by_schema.setdefault(run.schemas[table], []).append(run.folder)
        if not folders_by_schema:
            raise FileNotFoundError(f"no run has finished in {self.root}")
        return pooled(
            [
                self._read(table, schema, folders)
                for schema, folders in folders_by_schema.items()
            ]
        )

    def _read(self, table: str, schema_json: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json)).add("run", "string")
        df = read_folders(self.spark, self.location(table), schema, folders)
        return df.withColumn("run_no", substring_index("run", "-", 1).cast("int")).drop(
            "run"
        )

    def _manifest_path(self, run_number: int) -> str:
        return f"{self.root}/_runs/{run_number:08d}.json"
