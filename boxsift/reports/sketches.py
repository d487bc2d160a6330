"""Approximate statistics from bounded-size sketches, and samples small enough to plot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from boxsift.functions.geometry import Grid
from boxsift.functions.numeric import finite_or_null, utc_date
from boxsift.operators.catalogue import with_camera
from boxsift.operators.joins import lookup
from boxsift.schema import CELL_KEY, FRAME_KEY, GEOMETRY_COLUMNS
from boxsift.workspace import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_SKETCH_ACCURACY = 5000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent and use at most 16 KB.
SKETCH_BITS = 14


def geometry_quantiles(
    boxes: DataFrame,
    recordings: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each camera's finite box positions and sizes, along with their exact count `n`."""

    def summarize_column(name: str) -> Column:
        value = finite_or_null(name)
        estimates = percentile_approx(
            value, [pct / 100 for pct in percentiles], QUANTILE_SKETCH_ACCURACY
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            estimates.alias("estimates"),
        )

    return (
        with_camera(boxes, recordings)
        .groupBy("camera_id")
        .agg(array(*map(summarize_column, GEOMETRY_COLUMNS)).alias("summaries"))
        .select("camera_id", inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            "camera_id",
            "column_name",
            get(lit(list(percentiles)), "place").alias("pct"),
            "n",
            "estimate",
        )
    )


def write_occupancy_sketches(
    boxes: DataFrame, recordings: DataFrame, output_dir: str, grid: Grid = Grid()
) -> None:
    """Write HyperLogLog sketches of occupied cells and frames, per camera and UTC arrival date, to a new directory."""
    frame_hash = when(isnotnull("frame"), xxhash64(*FRAME_KEY))
    sketches = (
        with_camera(grid.place(boxes), recordings)
        .groupBy("camera_id", utc_date("received_at").alias("day"))
        .agg(
            count("*").alias("n_boxes"),
            hll_sketch_agg(xxhash64(*CELL_KEY), SKETCH_BITS).alias("cells"),
            hll_sketch_agg(frame_hash, SKETCH_BITS).alias("frames"),
        )
    )
    sketches.write.parquet(output_dir)


def merge_sketches(sketches: DataFrame, *group_by: Column | str) -> DataFrame:
    """Merge stored sketches to estimate occupancy per group. Cells and frames in multiple sketches are counted once."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"est_{name}")
        for name in ("cells", "frames")
    )
    return sketches.groupBy(*group_by).agg(
        F.sum("n_boxes").alias("n_boxes"), *estimates
    )


def estimate_occupancy(spark: SparkSession, *sketch_dirs: str) -> DataFrame:
    """Estimate occupancy per camera and day from stored sketches alone. Rows with a null `day` cover all days."""
    sketches = spark.read.parquet(*sketch_dirs)
    all_days = merge_sketches(sketches, "camera_id")
    return merge_sketches(sketches, "camera_id", "day").unionByName(
        all_days, allowMissingColumns=True
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum uniformly. For a given seed, the result depends only on row content.

    Each row gets an exponential waiting time derived from its hash, and the smallest times are selected.
    Duplicates share a hash, so they are counted first and their times generated as order statistics: for n copies,
    the gap from the k-th smallest time to the next is exponential with rate n - k. At most `size` draws are needed.
    """
    row_counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("n_copies")))
    stratum_sizes = materialize(
        row_counts.groupBy(*strata).agg(F.sum("n_copies").alias("stratum_size"))
    )

    def add_gap(acc: Column, draw_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("digest", draw_index, lit(seed)), 11) + 1
        ) / 2.0**53
        return acc - log(uniform) / (col("n_copies") - draw_index)

    rank = row_number().over(
        Window.partitionBy(*strata).orderBy("waiting_time", *df.columns)
    )
    sampled = (
        row_counts.withColumn("digest", xxhash64(*df.columns))
        .withColumn(
            "turn",
            explode(sequence(lit(0), least("n_copies", lit(size)).cast("int") - 1)),
        )
        .withColumn(
            "waiting_time", aggregate(sequence(lit(0), "turn"), lit(0.0), add_gap)
        )
        .withColumn("place", rank)
        .filter(col("place") <= size)
    )
    return lookup(sampled.select(*df.columns), stratum_sizes, strata)
