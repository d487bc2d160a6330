"""Stricter cleaning strategies in which removal decisions depend on each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from boxsift.functions.numeric import frames_between
from boxsift.operators.cleaners import Cleaner, CompositeCleaner, VanishingCleaner
from boxsift.operators.graphs import hop_counts
from boxsift.operators.ordered import with_preceding_max
from boxsift.operators.shards import SHARD, compute_recording_stats
from boxsift.operators.witnesses import PROBE_COLUMNS
from boxsift.schema import CELL_KEY, require_columns
from boxsift.workspace import materialize, numbered


def mark_in_stages(
    boxes: DataFrame, stages: Sequence[Cleaner], keep_shards: bool = False
) -> DataFrame:
    """Add `removed_by`: the name of the stage that removes each box, or null if it is kept.

    Each stage sees only the boxes kept by earlier stages. As with `Cleaner.mark`, the caller must handle
    failed recordings. With `keep_shards`, boxes that were partitioned by shard retain their shard column.
    """
    marked = boxes.withColumn("removed_by", lit(None).cast("string"))
    for stage_index, cleaner in enumerate(stages):
        # Each stage reads its input several times, so materialize it to avoid recomputing earlier stages' joins.
        marked = materialize(marked.drop(SHARD)) if stage_index else marked
        result = cleaner.assess(marked.filter(isnull("removed_by")))
        removed_by = coalesce("removed_by", when(col("is_removed"), cleaner.name))
        marked = (
            result.mark(result.census.gather(marked))
            .withColumn("removed_by", removed_by)
            .drop("is_removed")
        )
    return marked if keep_shards else marked.drop(SHARD)


def mark_until_stable(
    boxes: DataFrame,
    cleaner: VanishingCleaner = VanishingCleaner(),
    keep_shards: bool = False,
) -> DataFrame:
    """Add `removed_in_round`: the iteration of the vanishing cleaner that removes each box, or null if it is kept.

    This is computed without iterating. A lasting streak that is kept only because of its successor is removed
    one iteration after that successor. Its outcome therefore depends on the cell's next terminal streak: one that
    is either vanishing (removed in the first iteration) or not lasting (never removed). See `mark_in_stages`
    for `keep_shards`.
    """
    require_columns(boxes)
    stats = compute_recording_stats(boxes)
    all_streaks, slots = cleaner.finder.find_by_recording(
        cleaner.grid.place(boxes), stats
    )
    # A non-lasting streak matters only if it starts soon enough to prevent the previous streak's removal.
    within_lookahead = (
        frames_between("previous_streak_end", "start_frame") <= cleaner.lookahead
    )
    streaks = materialize(all_streaks.filter(cleaner.is_lasting() | within_lookahead))
    reverse_position = -col("streak_id")
    is_terminal = cleaner.is_vanishing() | ~cleaner.is_lasting()
    terminal = when(
        is_terminal,
        struct(
            reverse_position.alias("position"), cleaner.is_vanishing().alias("vanishes")
        ),
    )
    with_terminal = with_preceding_max(
        streaks, CELL_KEY, reverse_position, {"next_settler": terminal}
    )
    nearest_terminal = coalesce(terminal, "next_settler")
    removal_round = (
        (reverse_position - nearest_terminal["position"] + 1)
        .cast("int")
        .alias("removed_in_round")
    )
    index = cleaner.finder.index(
        with_terminal.filter(nearest_terminal["vanishes"]), removal_round, slots=slots
    )
    marked = index.attach(stats.gather(boxes), cleaner.grid.cell())
    return marked if keep_shards else marked.drop(SHARD)


def witness_chains(
    boxes: DataFrame, cleaner: CompositeCleaner = CompositeCleaner()
) -> DataFrame:
    """Return each short streak with `hops`, the length of its shortest path to a valid streak in the witness graph.

    A valid streak is neither short nor long, and hotspot streaks are excluded. Short streaks that are
    witnessed only by each other have no such path, so their `hops` is null and `is_rescued` is false.
    """
    boxes = cleaner.usable(boxes)
    candidates = cleaner.streaks(boxes).filter(
        isnotnull("duration") & ~cleaner.is_long() & ~cleaner.is_hotspot()
    )
    streaks = numbered(candidates, "node", ("source", "start_frame", "gx", "gy"))
    short_streaks = streaks.filter(cleaner.is_short())

    index = cleaner.finder.index(
        streaks, col("node").alias("via"), cleaner.is_short().alias("via_short")
    )
    boxes_with_streak = materialize(
        index.attach(boxes, cleaner.grid.cell(), how="inner")
    )
    pairs = cleaner.witnesses(
        short_streaks.select(*PROBE_COLUMNS, "node"),
        boxes_with_streak,
        "via",
        "via_short",
    )
    edges = materialize(
        pairs.select("node", "witness.via", "witness.via_short").distinct()
    )
    seeds = (
        edges.filter("not via_short").select("node", lit(1).alias("hops")).distinct()
    )

    joined = short_streaks.join(
        hop_counts(seeds, edges.filter("via_short")), "node", "left"
    )
    return joined.select(
        *CELL_KEY,
        "start_frame",
        col("hops").cast("int"),
        isnotnull("hops").alias("is_rescued")
    )
