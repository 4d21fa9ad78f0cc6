"""Running aggregates, ranks and top-N queries that never send a whole table or hot key to one task.

A window over a whole table, or over all rows of one key, runs in a single task. These operators
range-partition the sort order into blocks instead. Windows run within each block, and the pass that
carries values across blocks reads only one summary row per block.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchvault.functions.buckets import bucket

IDS_PER_BLOCK = 100_000
# Ratio between the minimum weights of consecutive tiers.
TIER_FACTOR = 4
_TIER_WEIGHTS = [TIER_FACTOR**tier for tier in range(15, 0, -1)]
_BANDS_PER_DOUBLING = 4096
_LEAST_EXPONENT = -1075

# For each running aggregate: its aggregate function and a null-safe merge of two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def id_block(log_id: Column) -> Column:
    """Bucket match ids into ordered blocks of at most ``IDS_PER_BLOCK`` positive ids."""
    return bucket(log_id, IDS_PER_BLOCK)


def value_band(value: Column) -> Column:
    """Bucket numbers into order-preserving logarithmic blocks, each spanning 0.02% of its value."""
    magnitude = F.floor((F.log2(F.abs(value)) - _LEAST_EXPONENT) * _BANDS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    how: Literal["sum", "min", "max"],
    value: Column,
    order: Column,
    block: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum, min or max of ``value`` over all preceding rows, or null if none.

    ``block`` must be non-decreasing in ``order``. ``rows`` is read twice.
    """
    aggregate, combine = _RUNNING_AGGREGATES[how]
    bucketed = rows.withColumn("block", block)
    block_key = [*within, "block"]
    preceding_blocks = preceding_rows_frame(
        Window.partitionBy(*within).orderBy("block")
    )
    block_prefixes = (
        bucketed.groupBy(*block_key)
        .agg(aggregate(value).alias("summary"))
        .select(
            *block_key, aggregate("summary").over(preceding_blocks).alias("carried")
        )
    )
    in_block = aggregate(value).over(
        preceding_rows_frame(Window.partitionBy(*block_key).orderBy(order))
    )
    running = combine(F.col("carried"), in_block)
    return bucketed.join(block_prefixes, block_key).select(
        *rows.columns, running.alias(output_col)
    )


def with_rank(
    rows: DataFrame,
    metric: str,
    output_col: str,
    within: Sequence[str] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the 1-based rank by descending ``metric``, with gaps after ties.

    The ``then`` columns are tiebreakers. Only distinct values are sorted, so a tie of any size
    collapses to one row. ``rows`` is read twice and should be materialized. The named columns must
    not contain nulls.
    """
    rank_key = [*within, metric, *then]
    tie_counts = rows.groupBy(*rank_key).agg(F.count("*").alias("tied"))
    descending = F.struct(metric, *then).desc(), -value_band(F.col(metric))
    running_counts = with_running_aggregate(
        tie_counts, "ahead", "sum", F.col("tied"), *descending, within
    )
    ranks = running_counts.select(
        *rank_key, (F.coalesce("ahead", F.lit(0)) + 1).alias(output_col)
    )
    return rows.join(ranks, rank_key).select(*rows.columns, output_col)


def top_rows(
    rows: DataFrame, metric: str, keys: Sequence[str], page_size: int, offset: int = 0
) -> DataFrame:
    """Return one page of rows by descending ``metric``, with their 1-based position in ``place``.

    The unique ``keys`` break ties, so pages never overlap. Each task emits only its top
    ``offset + page_size`` rows.
    """
    order = [F.col(metric).desc(), *keys]
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    top_n = rows.orderBy(*order).limit(offset + page_size)
    return top_n.select(position.alias("place"), "*").where(F.col("place") > offset)


def contenders(rows: DataFrame, metric: str, places: int, weight: str) -> DataFrame:
    """Return a superset of the top ``places`` rows by descending ``metric``, including all ties.

    Any ``places`` rows give a lower bound on the top-N cutoff. The bound comes from the highest
    ``weight`` tiers that contain enough rows, found by binary search. Every filter is pushed down to
    the scan, so for a table stored by tier, only the highest tiers are read if the metric grows with
    the weight. For any other metric the bound is loose, but the result is still correct.
    """

    def filter_by_weight(min_weight: int) -> DataFrame:
        return rows.where(F.col(weight) >= min_weight).select(metric).dropna()

    def has_enough_rows(min_weight: int) -> bool:
        return filter_by_weight(min_weight).limit(places).count() == places

    tier = bisect_left(_TIER_WEIGHTS, True, key=has_enough_rows)
    if tier == len(_TIER_WEIGHTS):
        return rows
    top_n = (
        filter_by_weight(_TIER_WEIGHTS[tier])
        .orderBy(F.col(metric).desc())
        .limit(places)
    )
    return rows.where(F.col(metric) >= F.lit(top_n.agg(F.min(metric)).first()[0]))
