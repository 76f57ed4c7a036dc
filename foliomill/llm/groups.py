"""Skew-aware joins of rows to per-group aggregates, for when one group may dominate the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 200
MAX_HOT_GROUPS = 20_000


def select_hot_groups(groups: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the largest ``groups`` by ``n_rows``, limited to a number that can be broadcast.

    Every other group has at most ``HOT_ROWS`` rows, or at most ``1 / MAX_HOT_GROUPS`` of all rows.
    """
    large_groups = groups.filter(F.col("n_rows") > HOT_ROWS)
    return large_groups.orderBy(F.desc("n_rows"), *key).limit(MAX_HOT_GROUPS)


def skew_join_groups(df: DataFrame, groups: DataFrame, *key: str) -> DataFrame:
    """Inner join ``df`` to ``groups``, a materialized table with one narrow row per join key.

    ``groups`` must have an ``n_rows`` column. Hot keys use a broadcast join, so only rows with
    non-skewed keys are shuffled.
    """
    hot_groups = F.broadcast(select_hot_groups(groups, key))
    non_skewed_df = df.join(hot_groups, list(key), "left_anti").join(groups, list(key))
    return df.join(hot_groups, list(key)).unionByName(non_skewed_df)
