"""Exactly-once upserts from a stream into plain Parquet.

Micro-batch n is run n + 1 of a `RunLog`. It writes only changed rows and commits them atomically across
all tables. A batch that Spark replays after a restart is skipped if its run was already committed, and
is otherwise reprocessed against the same stored state.

Rows are sorted by recording and time and stored in small row groups. Each batch pushes down a filter on its
recordings and their minimum times, so Parquet skips unrelated row groups without decoding them.
"""

import heapq
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from boxsift.functions.numeric import MAX_BIGINT
from boxsift.operators.joins import lookup
from boxsift.sources.runs import RunManifest, RunLog
from boxsift.streaming.uploads import start_stream
from boxsift.workspace import materialize

# Every 16th run also compacts the changes of the previous 15, every 256th those of the previous 255,
# and so on. Reading a table therefore scans only a few dozen directories, however long the stream has run.
COMPACTION_FACTOR = 16

ROWS_PER_ROW_GROUP = 20_000
MAX_PUSHDOWN_SOURCES = 50_000
MAX_PUSHDOWN_BOUNDS = 100


@dataclass(frozen=True)
class TableSpec:
    """Describes a stored table. Rows are upserted by `key`; without one, the table is append-only.

    `time` names the column that a batch can use to skip a recording's older rows. Its value must never
    decrease between successive versions of a row.
    """

    name: str
    key: Sequence[str] = ()
    time: str | None = None


class LiveTables:
    """Manages a stream's tables and checkpoint under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = RunLog(spark, root)

    def follow(
        self,
        stream: DataFrame,
        update: Callable[["Batch"], None],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Call `update` once per micro-batch, every `interval` or, if unset, until available data is processed."""
        last_committed_run = self.log.last_number()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < last_committed_run - 1:
                raise RuntimeError(
                    f"the checkpoint in {self.log.root} is older than its tables"
                )
            if batch_id >= last_committed_run:
                with self.log.new_run(batch_id + 1) as run:
                    update(Batch(batch_df, self.log, run))

        return start_stream(
            stream, process_batch, f"{self.log.root}/_checkpoint", interval
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table's current rows."""
        run_numbers = _find_covering_runs(self.log.last_number())
        return _get_current_rows(
            self.log.scan(table.name, run_numbers), table, run_numbers
        )


@dataclass(frozen=True)
class Batch:
    """A micro-batch's input `rows`, with access to the pre-batch table state. Each table can be written once."""

    rows: DataFrame
    log: RunLog
    run: RunManifest

    def stored(
        self, table: TableSpec, template_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Return stored rows that match `keys_df` on all its columns, projected to the columns of `template_df`.

        An optional "since" column in `keys_df` is not a join key but an inclusive lower bound on the time column.
        """
        run_numbers = _find_covering_runs(self.run.number - 1)
        if not run_numbers:
            return template_df.limit(0)
        join_keys = keys_df.drop("since").columns
        time_col = table.time if "since" in keys_df.columns else None
        lookup_df = materialize(
            keys_df.groupBy(*join_keys).agg(
                F.min("since" if time_col else lit(0)).alias("since")
            )
        )
        versions = self.log.scan(table.name, run_numbers)
        if "source" in join_keys:
            versions = versions.filter(_build_pushdown_filter(lookup_df, time_col))
        matched_df = lookup(
            versions,
            lookup_df,
            join_keys,
            "left_semi",
            where=_is_recent(time_col, col("since")),
        )
        return materialize(
            _get_current_rows(matched_df, table, run_numbers).select(
                *template_df.columns
            )
        )

    def upsert(self, table: TableSpec, df: DataFrame) -> None:
        """Insert rows into a table, replacing any stored rows with the same key."""
        self._write(table, df.withColumn("_retired", lit(False)))

    def replace(self, table: TableSpec, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only inserts, updates and tombstones."""
        before, after = (
            df.select(struct(*new_df.columns).alias(name))
            for df, name in ((old_df, "old"), (new_df, "new"))
        )
        join_condition = [
            col("old")[name].eqNullSafe(col("new")[name]) for name in table.key
        ]
        diff_df = before.join(after, join_condition, "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        changes = diff_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias("_retired")
        )
        self._write(table, changes.select("row.*", "_retired"))

    def _write(self, table: TableSpec, changes: DataFrame) -> None:
        run_number = self.run.number
        if runs_to_compact := _find_covering_runs(
            run_number - 1, after=run_number - _compaction_span(run_number)
        ):
            versions = self.log.scan(table.name, runs_to_compact).unionByName(
                changes.withColumn("run_no", lit(run_number))
            )
            changes = _get_latest_versions(versions, table)
        if "source" in changes.columns:
            changes = changes.hint("rebalance", "source").sortWithinPartitions(
                "source", *filter(None, [table.time])
            )
        self.log.write(self.run, table.name, changes, _parquet_write_options())


def _parquet_write_options() -> dict[str, object]:
    """Return options for small row groups that can be pruned by recording, via dictionary or else Bloom filter."""
    return {
        "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
        "parquet.bloom.filter.expected.ndv#source": ROWS_PER_ROW_GROUP,
        "parquet.bloom.filter.fpp#source": 1e-7,
    }


def _compaction_span(run_number: int) -> int:
    """Return how many runs a run's directory covers: the largest power of `COMPACTION_FACTOR` dividing `run_number`."""
    return (
        COMPACTION_FACTOR * _compaction_span(run_number // COMPACTION_FACTOR)
        if run_number % COMPACTION_FACTOR == 0
        else 1
    )


def _find_covering_runs(through: int, after: int = 0) -> list[int]:
    """Return the fewest runs whose directories contain all changes from the runs in (`after`, `through`]."""
    return (
        [through, *_find_covering_runs(through - _compaction_span(through), after)]
        if through > after
        else []
    )


def _get_latest_versions(versions: DataFrame, table: TableSpec) -> DataFrame:
    if not table.key:
        return versions.drop("run_no")
    latest = max_by(struct(*versions.drop("run_no").columns), "run_no")
    return versions.groupBy(*table.key).agg(latest.alias("row")).select("row.*")


def _get_current_rows(
    versions: DataFrame, table: TableSpec, run_numbers: Sequence[int]
) -> DataFrame:
    latest = _get_latest_versions(versions, table) if len(run_numbers) > 1 else versions
    return latest.filter(~col("_retired")).drop("_retired", "run_no")


def _is_recent(time_col: str | None, lower_bound: Column) -> Column:
    return isnull(time_col) | (col(time_col) >= lower_bound) if time_col else lit(True)


def _build_pushdown_filter(lookup_df: DataFrame, time_col: str | None) -> Column:
    """Build a predicate from literals for Parquet pushdown. Recordings with similar lower bounds share one bound.

    A batch with more than `MAX_PUSHDOWN_SOURCES` recordings falls back to a full table scan.
    """
    bounds = (
        lookup_df.groupBy("source")
        .agg(F.min(coalesce("since", lit(MAX_BIGINT))))
        .take(MAX_PUSHDOWN_SOURCES + 1)
    )
    if len(bounds) > MAX_PUSHDOWN_SOURCES:
        return lit(True)
    bounds.sort(key=operator.itemgetter(1))
    split_indices = heapq.nlargest(
        MAX_PUSHDOWN_BOUNDS,
        range(1, len(bounds)),
        lambda i: bounds[i][1] - bounds[i - 1][1],
    )
    groups = (
        bounds[start:end]
        for start, end in pairwise(sorted({0, *split_indices, len(bounds)}))
    )
    predicates = (
        col("source").isin(list(dict(group))) & _is_recent(time_col, lit(group[0][1]))
        for group in groups
    )
    return reduce(operator.or_, predicates, lit(False))
