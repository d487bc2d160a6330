"""A skew-aware join for lookup tables that store the expected number of matches for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from boxsift.operators.joins import broadcast_limit, size_in_bytes

MAX_HOT_KEYS = 20_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    weight_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a materialized lookup table with one fixed-width row per join key.

    A small lookup table is broadcast. For a large one, only the top `MAX_HOT_KEYS` rows by `weight_col` are broadcast.
    The remaining keys use a sort-merge join, where no key accounts for more than 1 / `MAX_HOT_KEYS` of all matches.
    """
    on = list(on)
    if size_in_bytes(lookup) <= broadcast_limit(lookup):
        return df.join(broadcast(lookup), on, how)
    hot_lookup = lookup.orderBy(desc(weight_col), *on).limit(MAX_HOT_KEYS)
    remaining_df = df.join(broadcast(hot_lookup.select(*on)), on, "left_anti")
    return df.join(broadcast(hot_lookup), on).unionByName(
        remaining_df.join(lookup.hint("merge"), on, how)
    )
