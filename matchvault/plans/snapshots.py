"""Jobs that build the serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators import snapshots
from matchvault.operators.joins import union_all
from matchvault.operators.profiles import player_summaries
from matchvault.operators.totals import ALIAS_TOTALS, MEDIC_TOTALS
from matchvault.session import materialize, resolve_output_folder
from matchvault.storage.holdings import (
    read_matches,
    read_exact_player_totals,
    read_exact_totals,
    find_warehouse,
)
from matchvault.storage.snapshots import Snapshots
from matchvault.storage.table import publish

# The columns each snapshot contributes to the refresh output, and defaults for the other columns.
_LISTED_COLUMNS = {
    "user_names": ("steam_id", "name"),
    "ranked_medic_stats": ("steam_id", "name", "drops", "drops_rank"),
    "medic_names": ("steam_id", "name", "count"),
    "global_stats": ("drops",),
}
_COLUMN_DEFAULTS = {
    "steam_id": "''",
    "name": "''",
    "count": "bigint(NULL)",
    "drops": "bigint(NULL)",
    "drops_rank": "bigint(NULL)",
}


def preferred_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's display name: the one they used in the most matches."""
    return snapshots.preferred_names(read_exact_totals(spark, data_dir, ALIAS_TOTALS))


def named_medics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and display name of every person who has played medic."""
    medics, aliases = read_exact_player_totals(spark, data_dir)
    names = snapshots.preferred_names(aliases)
    return snapshots.named_medics(MEDIC_TOTALS.for_readers(medics), names)


def medic_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    above_drops: int = snapshots.RANKED_DROPS_THRESHOLD,
) -> DataFrame:
    """Write the leaderboard: medics ranked by drops, and by drops per uber, second and game."""
    if find_warehouse(spark, data_dir):
        drops_filter = {"drops": (above_drops + 1, None)}
        medics = materialize(
            read_exact_totals(spark, data_dir, MEDIC_TOTALS, ranges=drops_filter)
        )
        aliases = read_exact_totals(
            spark, data_dir, ALIAS_TOTALS, medics.select("steam_id")
        )
        players = snapshots.named_medics(medics, snapshots.preferred_names(aliases))
    else:
        players = player_summaries(read_matches(spark, data_dir))
    return publish(snapshots.leaderboard(players, above_drops), out, "leaderboard")


def medic_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent aliases of everyone who has played medic, for use in medic search."""
    medics, aliases = read_exact_player_totals(spark, data_dir)
    return snapshots.medic_aliases(aliases, medics)


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum drops, ubers, games and time over all medics."""
    if find_warehouse(spark, data_dir):
        return snapshots.global_totals(read_exact_totals(spark, data_dir, MEDIC_TOTALS))
    return snapshots.global_totals(
        MEDIC_TOTALS.contributions(read_matches(spark, data_dir))
    )


def refresh_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish all four snapshots from one scan of the archive and return their unioned rows."""
    store = Snapshots(spark, resolve_output_folder(spark, out, "snapshots"))
    store.publish(snapshots.build_snapshots(*read_exact_player_totals(spark, data_dir)))

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        selected = _LISTED_COLUMNS[name]
        columns = [
            c if c in selected else F.expr(default).alias(c)
            for c, default in _COLUMN_DEFAULTS.items()
        ]
        return df.select(F.lit(name).alias("snapshot"), *columns)

    return union_all(align_schema(name, df) for name, df in store.read().items())
