"""Resumable cleaning in batches, so that an interrupted job loses only the batch in progress."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    max_by,
    try_divide,
    xxhash64,
)

from boxsift.operators.cleaners import Cleaner
from boxsift.operators.joins import exclude_recordings, filter_recordings
from boxsift.plans.cleaning import clean
from boxsift.plans.raw_folder import clean_files
from boxsift.sources.raw_files import select_files, source_of_file
from boxsift.sources.store import CleaningOutput
from boxsift.workspace import materialize


def clean_in_batches(
    boxes: DataFrame,
    output: CleaningOutput,
    cleaner: Cleaner,
    n_batches: int,
    expected_sources: DataFrame | None = None,
    max_batches: int | None = None,
) -> int:
    """Clean the recordings not yet completed in `output`, and return the number of batches run.

    Each batch is published as a separate run, and its report serves as a durable checkpoint.
    Partial output from an interrupted batch is overwritten. `max_batches` limits the number of
    batches run by this call, for jobs that must fit a time slot.
    """
    sources = (
        boxes.select("source")
        if expected_sources is None
        else boxes.select("source").union(expected_sources.select("source"))
    )

    def clean_batch(batch_sources: DataFrame) -> None:
        clean(filter_recordings(boxes, batch_sources), output, cleaner, batch_sources)

    return _run_batches(sources, output, clean_batch, n_batches, max_batches)


def clean_files_in_batches(
    files: DataFrame,
    output: CleaningOutput,
    cleaner: Cleaner,
    n_batches: int,
    pattern: str = "*",
) -> int:
    """Clean the matching files of a landing directory in resumable batches. See `clean_in_batches`."""
    files_with_source = select_files(files, pattern).withColumn(
        "source", source_of_file()
    )

    def clean_batch(batch_sources: DataFrame) -> None:
        clean_files(
            filter_recordings(files_with_source, batch_sources), output, cleaner
        )

    return _run_batches(
        files_with_source.select("source"), output, clean_batch, n_batches, None
    )


def _run_batches(
    sources: DataFrame,
    output: CleaningOutput,
    clean_batch: Callable[[DataFrame], None],
    n_batches: int,
    max_batches: int | None,
) -> int:
    pending = _assign_batches(materialize(sources.distinct()), n_batches)
    if not output.is_new():
        pending = exclude_recordings(pending, output.history())
    batch_ids = sorted(row.wave for row in pending.select("wave").distinct().collect())
    if not batch_ids and output.is_new():
        # Run one empty batch so that an empty input still produces readable output.
        batch_ids = [0]
    selected_ids = batch_ids[:max_batches]
    for batch_id in selected_ids:
        clean_batch(pending.filter(col("wave") == batch_id).select("source"))
    return len(selected_ids)


def read_progress(output: CleaningOutput) -> DataFrame:
    """Return the status, kept and removed row counts, and latest run number of each completed recording."""
    latest_run_aggs = max_by("status", "run_no").alias("status"), F.max("run_no").alias(
        "run_no"
    )
    completed = output.history().groupBy("source").agg(*latest_run_aggs)
    count_aggs = count_if(~col("is_removed")).alias("kept"), count_if(
        "is_removed"
    ).alias("removed")
    row_counts = output.boxes().groupBy("source").agg(*count_aggs)
    return (
        completed.join(row_counts, "source", "left")
        .fillna(0)
        .select("source", "status", "kept", "removed", "run_no")
    )


def _assign_batches(sources: DataFrame, n_batches: int) -> DataFrame:
    """Split the observed range of source hashes into equal-width batches.

    The first and last batches are never empty, given at least two distinct hashes.
    """
    source_hash = xxhash64("source").cast("double")
    min_hash, max_hash = sources.agg(F.min(source_hash), F.max(source_hash)).first()
    normalized_hash = coalesce(
        try_divide(source_hash - min_hash, lit(max_hash) - min_hash), lit(0.0)
    )
    return sources.withColumn(
        "wave", least(floor(normalized_hash * n_batches), lit(n_batches - 1))
    )
