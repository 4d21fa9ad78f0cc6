"""Per-player summaries, profiles and career stats, aggregated in one pass over the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.arrays import let, is_run_start
from matchvault.functions.classes import CLASSES, METRICS
from matchvault.functions.numbers import WIDE_DECIMAL
from matchvault.functions.players import medic_entries, name_uses, player_id
from matchvault.operators.ordering import with_rank
from matchvault.operators.players import MEDIC_FIELDS, NAME_FIELDS
from matchvault.operators.snapshots import is_ranked, most_used_name
from matchvault.operators.totals import MEDIC_TOTALS
from matchvault.session import materialize
from matchvault.sources.documents import parse_documents

# Maps each medic total to its source column in the player's null-name row of _player_sums.
_MEDIC_SUMS = {
    "games": "count",
    "heals": "heal",
    "drops": "drops",
    "ubers": "ubers",
    "medic_time": "use_time",
}


def medic_and_alias_totals(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute exact medic and alias totals, parsing the archive only once."""
    sums = materialize(_player_sums(matches))
    is_alias = F.col("name").isNotNull()
    medics = sums.where(~is_alias).select(
        "steam_id",
        *[F.col(source).alias(total) for total, source in _MEDIC_SUMS.items()],
    )
    aliases = sums.where(is_alias).select("steam_id", "name", "count", "use_time")
    return MEDIC_TOTALS.with_rates(medics), aliases


def player_summaries(matches: DataFrame) -> DataFrame:
    """Return each player's display ``name``, count of ``aliases`` and exact medic sums (0 if none)."""
    is_medic_row = F.col("name").isNull()
    medic_totals = [
        F.sum(F.when(is_medic_row, F.col(source)).otherwise(0)).alias(total)
        for total, source in _MEDIC_SUMS.items()
    ]
    return MEDIC_TOTALS.with_rates(
        _player_sums(matches)
        .groupBy("steam_id")
        .agg(
            most_used_name().alias("name"),
            F.count("name").alias("aliases"),
            *medic_totals,
        )
    )


def summaries_from_totals(medics: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the same result as :func:`player_summaries` from stored medic and alias totals."""
    names = aliases.groupBy("steam_id").agg(
        most_used_name().alias("name"), F.count("*").alias("aliases")
    )
    return names.join(medics, "steam_id", "full").fillna(0)


def player_profiles(summaries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per named player or medic: names, profile URL, medic totals and rank by drops."""
    players = materialize(summaries)
    ranks = with_rank(
        players.where(is_ranked()).select("steam_id", "drops"), "drops", "drops_rank"
    )
    return MEDIC_TOTALS.for_readers(
        players.join(ranks.drop("drops"), "steam_id", "left")
        .join(registry.select("steam_id", "url"), "steam_id", "left")
        .select(
            "steam_id",
            "name",
            "aliases",
            "url",
            F.col("games").alias("medic_games"),
            "drops",
            "ubers",
            "dpu",
            "drops_rank",
        )
    )


def player_careers(matches: DataFrame) -> DataFrame:
    """Return each player's match count, first and last match, main class and combat totals.

    Only plausible kills, deaths and damage are counted.
    """

    def with_steam_id(player: Column) -> Column:
        class_stats = player["value"]["class_stats"]
        return F.struct(
            player_id(player["key"]).alias("steam_id"), class_stats.alias("class_stats")
        )

    # Flag one row per player and match so that a plain count can replace a distinct count.
    def flag_first_entries(players: Column) -> Column:
        return F.transform(
            players,
            lambda player, i: player.withField(
                "is_first", is_run_start(players, i, "steam_id")
            ),
        )

    sorted_players = F.sort_array(F.transform(F.map_entries("players"), with_steam_id))
    entry = F.col("entry")
    is_known_class = entry["type"].isin(*CLASSES)
    rows = (
        parse_documents(matches, ["players.class_stats"])
        .select("log_id", F.inline(let(sorted_players, flag_first_entries)))
        .select("*", F.posexplode_outer("class_stats").alias("pos", "entry"))
    )
    careers = rows.groupBy("steam_id").agg(
        F.count_if(F.col("is_first") & (F.coalesce("pos", F.lit(0)) == 0)).alias(
            "matches"
        ),
        F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"),
        *[
            F.sum(F.when(is_known_class, m.counted(entry)).otherwise(0)).alias(m.name)
            for m in METRICS
        ],
        *[F.count_if(entry["type"] == name).alias(name) for name in CLASSES],
    )
    max_class_count = F.greatest(F.lit(1), *CLASSES)
    main_class = F.least(
        *[F.when(F.col(name) == max_class_count, name) for name in CLASSES]
    )
    return careers.withColumn("main_class", main_class).drop(*CLASSES)


def _player_sums(matches: DataFrame) -> DataFrame:
    """Aggregate by player and name, grouping each player's medic entries under a null name."""
    counters = ("heal", "drops", "ubers")

    def build_name_entry(name_use: Column) -> Column:
        null_counters = [F.lit(None).cast("long").alias(name) for name in counters]
        return F.struct(
            name_use["steam_id"].alias("steam_id"),
            name_use["name"].alias("name"),
            *null_counters,
        )

    def build_medic_entry(medic: Column) -> Column:
        return F.struct(
            medic["steam_id"].alias("steam_id"),
            F.lit(None).cast("string").alias("name"),
            *[medic[name].alias(name) for name in counters],
        )

    entries = F.concat(
        F.transform(name_uses(F.col("names")), build_name_entry),
        F.transform(medic_entries(F.col("players")), build_medic_entry),
    )
    sums = [
        F.sum(F.col(name).cast(WIDE_DECIMAL)).alias(name)
        for name in ("use_time", *counters)
    ]
    return (
        parse_documents(matches, (*MEDIC_FIELDS, *NAME_FIELDS))
        .select(
            F.coalesce("info.total_length", F.lit(0)).alias("use_time"),
            F.inline(entries),
        )
        .groupBy("steam_id", "name")
        .agg(F.count("*").alias("count"), *sums)
    )
