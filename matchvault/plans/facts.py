"""Jobs that flatten the archive. Each is a single scan; only field profiling needs a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import census, matches, players
from matchvault.operators.paths import extract_path_values
from matchvault.session import resolve_output_folder
from matchvault.sources.documents import parse_documents
from matchvault.sources.tables import table_path
from matchvault.storage.holdings import read_matches, read_variants
from matchvault.storage.table import publish
from matchvault.storage.warehouse import Warehouse

# JSON paths extracted from the documents by default.
DEFAULT_PATHS = (
    "$.error",
    "$.info.*",
    "$.rounds[].events[].time",
    "$.players.*.class_stats[].assists",
    "$.players.*.medicstats.avg_time_to_build",
)


def document_parse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the documents as a typed, nested table and return a summary of each.

    Operators accept this table in place of the archive, which enables column pruning.
    """
    parsed = publish(
        parse_documents(read_matches(spark, data_dir)).drop("body"), out, "documents"
    )
    return matches.summarize_documents(parsed)


def extract_paths(
    spark: SparkSession, data_dir: str, paths: Sequence[str]
) -> DataFrame:
    """Extract the values at ``paths`` from every document. Stored variants avoid JSON parsing."""
    return extract_path_values(read_variants(spark, data_dir), paths)


def document_path_extract(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    paths: Sequence[str] = DEFAULT_PATHS,
) -> DataFrame:
    """Load ``logs_raw`` into a warehouse as variants and extract the values at ``paths``."""
    root = resolve_output_folder(spark, out, "warehouse")
    Warehouse(spark, root, table_path(data_dir, "logs_raw"), kept=()).store_variants()
    return extract_paths(spark, root, paths)


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field found in the documents: its types, frequency and id range."""
    return census.profile_fields(read_matches(spark, data_dir))


def player_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and player key, with the account id, team and medic counters."""
    return players.player_entries(read_matches(spark, data_dir))


def medic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and medic. The medic totals aggregate these rows."""
    return players.medic_facts(read_matches(spark, data_dir))


def medic_outcome_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medic's healing and ubers with the match's map and recorded outcome."""
    return players.medic_outcome_facts(read_matches(spark, data_dir))


def name_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and name entry, unfiltered."""
    return players.name_facts(read_matches(spark, data_dir))


def class_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match, player and class played, with implausible values flagged."""
    return players.class_entries(read_matches(spark, data_dir))


def match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's player ids and medic keys, which serve as lookup keys."""
    return players.rosters(read_matches(spark, data_dir))


def round_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per round event. Supports both document layouts."""
    return matches.round_events(read_matches(spark, data_dir))


def round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures and times of each match's first two rounds, which decide stopwatch games."""
    return matches.round_summary(read_matches(spark, data_dir))


def stopwatch_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stopwatch match's winner and whether they won on captures or on time."""
    return matches.stopwatch_winners(read_matches(spark, data_dir))


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, with its score, opponent's score, win and midfights."""
    return matches.team_results(read_matches(spark, data_dir))


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's result and class totals. The map totals aggregate these rows."""
    return matches.match_facts(read_matches(spark, data_dir))
