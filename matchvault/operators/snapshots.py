"""Snapshot tables for readers: preferred names, medic leaderboard, medic aliases and global totals.

These operators expect exact sums, and cast to bigint only after filtering, ranking and aggregating.
A sum that overflows therefore becomes null without affecting other values or which rows appear.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.numbers import WIDE_DECIMAL
from matchvault.functions.players import is_bot
from matchvault.operators.key_sets import KeySet
from matchvault.operators.ordering import with_rank
from matchvault.operators.totals import ALIAS_TOTALS, GLOBAL_TOTALS, MEDIC_TOTALS
from matchvault.session import materialize

# Exclusive lower bounds: drops for a medic to be ranked, and uses for an alias to be frequent.
RANKED_DROPS_THRESHOLD = 100
FREQUENT_ALIAS_THRESHOLD = 10
RANKED_COLUMNS = (
    "steam_id",
    "name",
    "games",
    "ubers",
    "drops",
    "medic_time",
    "dps",
    "dpu",
    "dpg",
)
RANKED_METRICS = ("drops", "dpu", "dps", "dpg")


def most_used_name() -> Column:
    """Aggregate alias totals to the most used name, breaking ties by the greatest name."""
    return F.max(F.when(F.col("name").isNotNull(), F.struct("count", "name")))["name"]


def preferred_names(aliases: DataFrame) -> DataFrame:
    """Select each player's display name from the alias totals."""
    return aliases.groupBy("steam_id").agg(most_used_name().alias("name"))


def named_medics(medics: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join medic totals to display names, excluding bots."""
    return medics.where(~is_bot(F.col("steam_id"))).join(names, "steam_id")


def is_ranked(drops_threshold: int = RANKED_DROPS_THRESHOLD) -> Column:
    """Return whether a row of name and medic totals qualifies for the leaderboard."""
    is_named_human = F.col("name").isNotNull() & ~is_bot(F.col("steam_id"))
    return is_named_human & (F.col("drops") > drops_threshold)


def leaderboard(
    players: DataFrame, drops_threshold: int = RANKED_DROPS_THRESHOLD
) -> DataFrame:
    """Rank rows of name and medic totals by drops and by each drop rate. Ties share a rank."""
    medics = materialize(
        players.where(is_ranked(drops_threshold)).select(*RANKED_COLUMNS)
    )
    per_metric = medics.select(
        "*", F.posexplode(F.array(*RANKED_METRICS)).alias("metric", "value")
    )
    # Break ties on the exact drop count, since large counts lose precision as doubles.
    exact = F.when(
        F.col("metric") == RANKED_METRICS.index("drops"), F.col("drops")
    ).otherwise(0)
    per_metric = per_metric.withColumn("exact", exact)
    ranked = with_rank(per_metric, "value", "rank", within=["metric"], then=["exact"])
    rank_columns = [
        F.max(F.when(F.col("metric") == index, F.col("rank"))).alias(f"{metric}_rank")
        for index, metric in enumerate(RANKED_METRICS)
    ]
    return MEDIC_TOTALS.for_readers(ranked.groupBy(*RANKED_COLUMNS).agg(*rank_columns))


def is_frequent_alias(usage_threshold: int = FREQUENT_ALIAS_THRESHOLD) -> Column:
    """Return whether an alias was used in enough matches to be included in medic searches."""
    return F.col("count") > usage_threshold


def medic_aliases(
    aliases: DataFrame,
    medics: DataFrame,
    usage_threshold: int = FREQUENT_ALIAS_THRESHOLD,
) -> DataFrame:
    """Return the frequent aliases of every player who has played medic, including bots."""
    frequent_aliases = aliases.where(is_frequent_alias(usage_threshold))
    return ALIAS_TOTALS.for_readers(
        frequent_aliases.join(medics, "steam_id", "left_semi")
    )


def global_totals(medics: DataFrame) -> DataFrame:
    """Sum all medics into one row, with nulls if there are none. Accepts unmerged deltas."""
    has_games = F.sum("games") > 0
    sums = {
        name: F.sum(F.col(name).cast(WIDE_DECIMAL)) for name in GLOBAL_TOTALS.measures
    }
    aggregates = [
        F.when(has_games, sums[name]).try_cast("bigint").alias(name) for name in sums
    ]
    return medics.agg(*aggregates).select("drops", "ubers", "games", "medic_time")


def build_snapshots(medics: DataFrame, aliases: DataFrame) -> dict[str, DataFrame]:
    """Build all four snapshots from one state of the medic and alias totals, by table name."""
    names = materialize(preferred_names(aliases))
    return {
        "user_names": names,
        "ranked_medic_stats": leaderboard(named_medics(medics, names)),
        "medic_names": medic_aliases(aliases, medics),
        "global_stats": global_totals(medics),
    }


def update_snapshots(
    previous: Mapping[str, DataFrame],
    changed_ids: KeySet,
    medics: DataFrame,
    aliases: DataFrame,
    all_medics: DataFrame,
) -> dict[str, DataFrame]:
    """Incrementally update the ``previous`` snapshots from the totals of ``changed_ids``.

    Unlike a sum, the most used name is not additive, so it is recomputed from all aliases of each
    changed player. Other players' rows are carried over without a shuffle. Only the leaderboard is
    fully re-ranked, since any rank may change. It stores drop counts that overflow a bigint as
    null, so ``changed_ids`` must include the medics with such counts.
    """
    names = materialize(preferred_names(aliases))
    medics = materialize(medics)

    def union_unchanged(snapshot: str, updates: DataFrame) -> DataFrame:
        return changed_ids.omit(previous[snapshot].select(*updates.columns)).union(
            updates
        )

    candidates = named_medics(medics, names).select(*RANKED_COLUMNS)
    return {
        "user_names": union_unchanged("user_names", names),
        "ranked_medic_stats": leaderboard(
            union_unchanged("ranked_medic_stats", candidates)
        ),
        "medic_names": union_unchanged("medic_names", medic_aliases(aliases, medics)),
        "global_stats": global_totals(all_medics),
    }
