"""Join and deduplication helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast threshold in rows: tens of megabytes for a table with a few numeric columns.
BROADCAST_ROWS = 2_000_000


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a table that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. Aggregating by the same key before
    or after the join prevents this, so the join keys are wrapped in an identity expression that
    hides their partitioning from the planner.
    """
    join_keys = [on] if isinstance(on, str) else on
    identity_exprs = {key: F.greatest(key, key) for key in join_keys}
    return df.join(lookup_df.withColumns(identity_exprs), join_keys, how).withColumns(
        identity_exprs
    )


def is_broadcastable(count: int) -> bool:
    """Return whether ``count`` narrow rows fit within the broadcast threshold."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if ``count`` allows it, else a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(count) else df.hint("merge")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, shuffling fewer rows than a window."""
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(F.max_by(value_struct, order).alias("picked"))
    return latest.select(
        *[name if name in keys else f"picked.{name}" for name in df.columns]
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)
