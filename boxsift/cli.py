"""Command-line interface."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from boxsift import queries
from boxsift.operators.cleaners import DEFAULT_CLEANERS, Cleaner
from boxsift.operators.literal import LITERAL_CLEANERS
from boxsift.plans import archiving, cleaning, exploration, raw_folder, resuming
from boxsift.session import build_session
from boxsift.sources.raw_files import read_drop_folder
from boxsift.sources.store import CleaningOutput
from boxsift.sources.tables import Tables, read_pooled_schema, read_detections
from boxsift.streaming import boxes, files, monitors, streaks
from boxsift.streaming.live_tables import LiveTables
from boxsift.streaming.uploads import read_uploads
from boxsift.workspace import scratch_scope

CLEANERS = {
    cleaner.name.removeprefix("clean_"): cleaner
    for cleaner in (*DEFAULT_CLEANERS, *LITERAL_CLEANERS)
}
STREAMS = {
    "ingest": boxes.ingest_boxes,
    "confirm": boxes.confirm_points,
    "streaks": streaks.track_streaks,
    "static_cells": streaks.ban_static_cells,
    "hotspots": streaks.alert_on_hotspots,
    "vanishing": streaks.judge_vanishing,
    "roi_activity": monitors.count_roi_activity,
    "lateness": monitors.measure_lateness,
}
ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and clean up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("boxsift").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.run(spark, args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `boxsift.queries` modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if not info.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a table with a source column, or files of one recording each."""
    output = _build_output(spark, args)
    cleaner = _build_cleaner(args)
    if not args.waves:
        _show_report(
            cleaning.clean_path(spark, args.input, output, cleaner, args.pattern)
        )
        return
    if read_pooled_schema(spark, args.input):
        resuming.clean_in_batches(
            read_detections(spark, args.input, args.pattern),
            output,
            cleaner,
            args.waves,
        )
    else:
        drop_folder = read_drop_folder(spark, args.input)
        resuming.clean_files_in_batches(
            drop_folder, output, cleaner, args.waves, args.pattern
        )
    _show_report(output.history())


def _clean_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean each file as one recording, even if it has a column named source."""
    drop_folder = read_drop_folder(spark, args.input)
    _show_report(
        raw_folder.clean_files(
            drop_folder, _build_output(spark, args), _build_cleaner(args), args.pattern
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean each file of a drop folder once, as it lands."""
    watch_args = (
        args.input,
        _build_output(spark, args),
        _build_cleaner(args),
        args.pattern,
        args.every,
    )
    files.watch_drop_folder(spark, *watch_args).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the current boxes of a cleaning output to one new table, partitioned by is_removed."""
    _build_output(spark, args).boxes().write.partitionBy("is_removed").parquet(
        args.target
    )


def _stale(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of an output or archive that reruns have left without current rows, one per line."""
    for folder in _build_output(spark, args).stale_folders():
        print(folder)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consolidate the cleaned boxes of a cleaning output into an archive by camera and day."""
    archive = archiving.Archive(spark, args.target)
    archiving.archive_cleaning_output(
        _build_output(spark, args), spark.read.parquet(args.recordings), archive
    )
    archiving.summarize_archive(archive).orderBy(*archiving.PARTITION_COLUMNS).show(
        ROWS_SHOWN, truncate=False
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print shape and first rows, and write the tables behind a density map and a box overlay."""
    exploration.explore(spark, args.input, args.target, args.pattern)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the tables of a streaming job current with a folder of uploads."""
    update_fn = STREAMS[args.job]
    if update_fn is monitors.count_roi_activity:
        if not args.catalogue:
            raise SystemExit("roi_activity needs --catalogue")
        update_fn = partial(update_fn, catalogue=Tables(spark, args.catalogue))
    uploads = read_uploads(spark, args.input, max_files=args.max_files)
    LiveTables(spark, args.target).follow(
        uploads, update_fn, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = discover_queries()[args.name](spark, args.data)
    if args.target:
        result.write.parquet(args.target)
    else:
        result.show(ROWS_SHOWN, truncate=False)


def _build_cleaner(args: argparse.Namespace) -> Cleaner:
    cleaner = CLEANERS[args.cleaner]
    field_types = {field.name: field.type for field in fields(cleaner)}
    try:
        overrides = (override.split("=") for override in args.set)
        return replace(
            cleaner,
            **{
                name: field_types[name](*map(float, value.split(",")))
                for name, value in overrides
            },
        )
    except (KeyError, TypeError, ValueError) as error:
        raise SystemExit(
            f"bad --set ({error}); {args.cleaner} has the settings {', '.join(field_types)}"
        ) from error


def _build_output(spark: SparkSession, args: argparse.Namespace) -> CleaningOutput:
    return CleaningOutput(spark, args.output, args.cleaned, args.removed, args.pooled)


def _show_report(report: DataFrame) -> None:
    rounded = report.withColumn("removed_pct", F.round("removed_pct", 1))
    rounded.orderBy("status", "source").show(ROWS_SHOWN, truncate=False)
    totals = (F.sum(name).alias(name) for name in ("total", "removed"))
    report.groupBy("status").agg(count("*").alias("recordings"), *totals).orderBy(
        "status"
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    input_opts, output_opts, cleaner_opts, trigger_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_opts.add_argument("input", help="file, folder or glob to read")
    input_opts.add_argument(
        "--pattern",
        default="*",
        help="recordings to take, by whole name; a star is any text",
    )
    output_opts.add_argument("output", help="folder of the cleaning output")
    output_opts.add_argument(
        "--cleaned", help="folder of kept boxes (default: OUTPUT/cleaned)"
    )
    output_opts.add_argument(
        "--removed", help="folder of removed boxes (default: OUTPUT/removed)"
    )
    output_opts.add_argument(
        "--pooled",
        action="store_true",
        help="let recordings share files instead of having a folder each",
    )
    cleaner_opts.add_argument("--cleaner", choices=CLEANERS, default="composite")
    cleaner_opts.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="max_gap=12, region=0,0,1640, ...",
    )
    trigger_opts.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, as in "1 minute" (default: catch up and stop)',
    )

    parser = argparse.ArgumentParser(
        prog="boxsift", description="Clean and profile the boxes of an object detector."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    clean_parser = add_command("clean", _clean, input_opts, output_opts, cleaner_opts)
    clean_parser.add_argument(
        "--waves",
        type=int,
        help="work in this many waves, and skip recordings that are finished",
    )
    add_command("clean-files", _clean_files, input_opts, output_opts, cleaner_opts)
    add_command("watch", _watch, input_opts, output_opts, cleaner_opts, trigger_opts)
    add_command("export", _export, output_opts).add_argument(
        "target", help="new folder"
    )
    add_command("stale", _stale, output_opts)
    archive_parser = add_command("archive", _archive, output_opts)
    archive_parser.add_argument("recordings", help="Parquet catalogue of the videos")
    archive_parser.add_argument("target", help="folder of the archive")
    add_command("explore", _explore, input_opts).add_argument(
        "target", help="new folder for the views"
    )
    stream_parser = add_command("stream", _stream, trigger_opts)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("input", help="folder in which uploads land")
    stream_parser.add_argument(
        "target", help="folder of the job's tables and checkpoint"
    )
    stream_parser.add_argument("--max-files", type=int, help="files per micro-batch")
    stream_parser.add_argument(
        "--catalogue", help="data folder with the recordings and cameras"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data", help="data folder")
    query_parser.add_argument(
        "--target", help="new folder for the result (default: print its first rows)"
    )
    return parser
