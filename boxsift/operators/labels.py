"""Labels for individual boxes, derived from human reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from boxsift.operators.joins import lookup
from boxsift.schema import FRAME_KEY
from boxsift.workspace import materialize

REVIEW_JOIN_KEYS = (*FRAME_KEY, "box_index")
REVIEW_TYPE = "struct<reviewed_at: timestamp, review_id: bigint, is_real: boolean>"


def get_latest_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Return each box's latest review with a non-null `is_real`, as a `review` struct that sorts by recency."""
    review = struct("reviewed_at", "review_id", "is_real")
    return (
        reviews.filter(isnotnull("is_real"))
        .groupBy(*REVIEW_JOIN_KEYS)
        .agg(F.max(review).alias("review"))
    )


def join_labels(boxes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_real` from each box's latest decided review, dropping boxes that have none."""
    labels = get_latest_decided_reviews(reviews).select(
        *REVIEW_JOIN_KEYS, "review.is_real"
    )
    return lookup(
        boxes,
        materialize(labels),
        REVIEW_JOIN_KEYS,
        "inner",
        frames=(col("frame"), col("frame")),
    )
