"""Maintain a verdicts table in which manual reviews override the cleaner."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from boxsift.operators.cleaners import Cleaner
from boxsift.operators.joins import exclude_recordings, lookup, filter_recordings
from boxsift.operators.labels import (
    REVIEW_TYPE,
    REVIEW_JOIN_KEYS,
    get_latest_decided_reviews,
)
from boxsift.operators.shards import SHARD, compute_recording_stats
from boxsift.reports.removals import with_status
from boxsift.sources.store import TablePart, RecordingStore
from boxsift.workspace import materialize

VERDICTS_TABLE = "verdicts"
UNMATCHED_REVIEWS_TABLE = "unmatched_reviews"


def write_verdicts(boxes: DataFrame, store: RecordingStore, cleaner: Cleaner) -> None:
    """Write boxes with the cleaner's verdict and a null review, excluding failed recordings."""
    verdicts = cleaner.assess(boxes)
    report = materialize(with_status(verdicts.counts))
    flagged_boxes = verdicts.mark(verdicts.census.gather(boxes)).drop(SHARD)
    valid_boxes = exclude_recordings(
        flagged_boxes, report.filter(col("status") == "error")
    )
    rows = valid_boxes.withColumnRenamed("is_removed", "rule_removed").withColumn(
        "review", lit(None).cast(REVIEW_TYPE)
    )
    store.publish(
        [
            TablePart(
                VERDICTS_TABLE,
                rows,
                report.filter("total > 0"),
                verdicts.census.is_even,
            )
        ],
        report,
    )


def merge_reviews(reviews: DataFrame, store: RecordingStore) -> DataFrame:
    """Merge a batch of reviews into the table, and return those that match no stored box.

    Each box keeps its latest review, so the merge is idempotent and batches may arrive in any
    order. Only the partitions of recordings referenced by the batch are rewritten.
    """
    stored = store.read(VERDICTS_TABLE)
    review_keys = materialize(reviews.select(*REVIEW_JOIN_KEYS).distinct())
    matched_keys = materialize(
        lookup(
            stored.select(*REVIEW_JOIN_KEYS), review_keys, REVIEW_JOIN_KEYS, "left_semi"
        ).distinct()
    )
    unmatched = lookup(reviews, matched_keys, REVIEW_JOIN_KEYS, "left_anti")

    report = materialize(
        matched_keys.groupBy("source").agg(
            lit("ok").alias("status"), count("*").alias("n_reviewed")
        )
    )
    updates = materialize(
        get_latest_decided_reviews(reviews).withColumnRenamed("review", "offered")
    )
    affected_rows = filter_recordings(stored, report)
    frame = col("frame")
    recording_stats = compute_recording_stats(affected_rows)
    joined = lookup(
        recording_stats.gather(affected_rows),
        updates,
        REVIEW_JOIN_KEYS,
        frames=(frame, frame),
    ).drop(SHARD)
    merged = joined.withColumn("review", greatest("review", "offered")).drop("offered")
    store.publish(
        [TablePart(VERDICTS_TABLE, merged, report, recording_stats.is_even)],
        report,
        **{UNMATCHED_REVIEWS_TABLE: unmatched}
    )
    return store.latest(UNMATCHED_REVIEWS_TABLE)


def read_current_verdicts(store: RecordingStore) -> DataFrame:
    """Return every stored box with `rule_removed`, the final `is_removed` and the deciding `review_id`, if any."""
    resolved_columns = {
        "is_removed": coalesce(~col("review.is_real"), "rule_removed"),
        "review_id": col("review.review_id"),
    }
    return store.read(VERDICTS_TABLE).withColumns(resolved_columns).drop("review")
