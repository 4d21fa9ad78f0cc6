"""Detect sums that overflow a bigint and identify the matches that cause the overflow."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.numbers import WIDE_DECIMAL
from matchvault.operators.joins import broadcast_if_small, skew_safe_join, union_all
from matchvault.operators.ordering import id_block, value_band, with_running_aggregate
from matchvault.operators.totals import Totals
from matchvault.session import materialize
from matchvault.sources.documents import parse_documents

_SUM_KEY = ["totals", "total_key", "name", "metric"]


def find_overflowed_sums(tables: Mapping[Totals, DataFrame]) -> DataFrame:
    """Return ``exact_total`` and ``parts`` for each key and ``metric`` that overflows a bigint."""

    def unpivot_overflowed(totals: Totals, sums: DataFrame) -> DataFrame:
        parts = F.col(totals.counter).alias("parts")
        return _unpivot_metrics(
            totals, sums.where(totals.has_overflowed()), "exact_total", parts
        )

    sums = union_all(unpivot_overflowed(*table) for table in tables.items())
    return sums.where(F.col("exact_total").try_cast("bigint").isNull())


def find_overflow_causes(
    tables: Mapping[Totals, DataFrame], matches: DataFrame
) -> DataFrame:
    """For each overflowed sum, return the fewest ``matches`` whose removal brings it back in range.

    Matches are selected by descending ``contribution`` in the direction of the sum, with ties broken
    by highest id. No matches are read unless a sum has overflowed.

    A match is a cause if it and all matches after it in that order still sum past the limit. None of
    those contributes more than it does, so its contribution must exceed the limit divided by the
    sum's ``parts``. This bound filters out every match with plausible counters before any shuffle.
    """
    total = F.col("exact_total")
    amount = F.col("amount")
    limit = F.lit(2**63 - 1).cast(WIDE_DECIMAL) + (total < 0).cast("int")
    sums = materialize(
        find_overflowed_sums(tables).withColumn("sum", F.monotonically_increasing_id())
    )
    overflow_counts = dict(sums.groupBy("totals").count().collect())
    if not (
        affected := [totals for totals in tables if totals.title in overflow_counts]
    ):
        affected, matches = list(tables)[:1], matches.limit(0)
    elif len(affected) > 1:
        fields = [field for totals in affected for field in totals.fields]
        matches = materialize(parse_documents(matches, fields).drop("body"))

    sums = broadcast_if_small(sums, sum(overflow_counts.values()))
    contributions = union_all(
        _unpivot_metrics(
            totals, totals.contributions(matches), "contribution", F.col("log_id")
        )
        for totals in affected
    )
    candidates = materialize(
        skew_safe_join(contributions, sums, _SUM_KEY)
        .withColumn("amount", F.col("contribution") * F.signum(total).cast("int"))
        .where(amount > F.floor(limit / F.col("parts")) - 1)
        .withColumn("excess", F.abs(total) - limit)
    )
    # A match is preceded by all greater amounts and by equal amounts with a higher id.
    ties = candidates.groupBy("sum", "amount").agg(F.sum(amount).alias("tied"))
    amount_desc = amount.desc(), -value_band(amount)
    ties = with_running_aggregate(
        ties, "greater", "sum", F.col("tied"), *amount_desc, ["sum"]
    )
    log_id_desc = F.col("log_id").desc(), -id_block(F.col("log_id"))
    running_sums = with_running_aggregate(
        candidates, "equal", "sum", amount, *log_id_desc, ["sum", "amount"]
    )
    preceding_sum = F.zeroifnull("greater") + F.zeroifnull("equal")
    causes = skew_safe_join(running_sums, ties, ["sum", "amount"]).where(
        preceding_sum < F.col("excess")
    )
    return causes.select(*_SUM_KEY, "exact_total", "log_id", "contribution")


def _unpivot_metrics(
    totals: Totals, rows: DataFrame, value_name: str, passthrough_col: Column
) -> DataFrame:
    """Unpivot to one row per metric that can overflow."""
    values = F.array(*[F.col(name).cast(WIDE_DECIMAL) for name in totals.unchecked])
    metric_entries = F.explode(F.map_from_arrays(F.lit(list(totals.unchecked)), values))
    return rows.select(
        *totals.label(), metric_entries.alias("metric", value_name), passthrough_col
    )
