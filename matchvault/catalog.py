"""Expose the archive's relations as temporary views and its game rules as SQL functions."""

import re
import threading
from collections.abc import Callable, Mapping
from functools import cache, partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from matchvault.functions.classes import CLASSES, METRICS
from matchvault.functions.maps import STOPWATCH_PATTERN, VERSION_SUFFIX_PATTERN
from matchvault.functions.players import OLD_KEY_PATTERN
from matchvault.functions.scoring import TEAMS
from matchvault.operators import matches, players, snapshots
from matchvault.operators.profiles import medic_and_alias_totals
from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS
from matchvault.sources.documents import DOCUMENT_SCHEMA, parse_documents, with_variant
from matchvault.storage import holdings
from matchvault.storage.table import all_rows
from matchvault.storage.warehouse import Warehouse

# Schema of the ``doc`` column in the ``matches`` view, which the SQL functions take as input.
_DOCUMENT_SCHEMA = StructType(
    [*DOCUMENT_SCHEMA.fields, StructField("has_rounds", BooleanType())]
)
# Temporary views are session-scoped, and multiple threads may share a session.
_REGISTRATION_LOCK = threading.RLock()

# DataFrame builders by view name. Called only on registration, since some scan the archive.
Relations = Mapping[str, Callable[[], DataFrame]]


def get_archive_relations(raw_df: DataFrame) -> Relations:
    """Return all relations for a table of text or typed documents. Player totals share a parse."""
    get_totals = cache(lambda: medic_and_alias_totals(raw_df))
    get_medics = lambda: get_totals()[0]
    get_aliases = lambda: get_totals()[1]
    get_names = cache(lambda: snapshots.preferred_names(get_aliases()))
    get_variants = partial(
        with_variant if "body" in raw_df.columns else all_rows, raw_df
    )
    return _build_document_views(lambda: raw_df, get_variants) | {
        MEDIC_TOTALS.name: lambda: MEDIC_TOTALS.for_readers(get_medics()),
        ALIAS_TOTALS.name: lambda: ALIAS_TOTALS.for_readers(get_aliases()),
        MAP_TOTALS.name: lambda: MAP_TOTALS.of(raw_df),
        "user_names": get_names,
        "ranked_medic_stats": lambda: snapshots.leaderboard(
            snapshots.named_medics(get_medics(), get_names())
        ),
        "medic_names": lambda: snapshots.medic_aliases(get_aliases(), get_medics()),
        "global_stats": lambda: snapshots.global_totals(get_medics()),
    }


def get_warehouse_relations(warehouse: Warehouse) -> Relations:
    """Return all warehouse relations, including the index, totals, snapshots and registry."""
    stored = {
        table.name: partial(warehouse.totals.read, table)
        for table in warehouse.totals.tables
    }
    stored |= {
        name: partial(all_rows, df) for name, df in warehouse.snapshots.read().items()
    }
    stored |= {
        "match_index": warehouse.archive.index,
        "vanity_urls": warehouse.registry.read,
    }
    return (
        _build_document_views(
            cache(warehouse.archive.read), warehouse.archive.with_variants
        )
        | stored
    )


def get_folder_relations(spark: SparkSession, folder: str) -> Relations:
    """Return all relations for a data folder or a warehouse."""
    if warehouse := holdings.find_warehouse(spark, folder):
        return get_warehouse_relations(warehouse)
    return {
        **get_archive_relations(holdings.read_matches(spark, folder)),
        "match_index": partial(holdings.read_index, spark, folder),
        "vanity_urls": partial(holdings.read_addresses, spark, folder),
    }


def register(spark: SparkSession, relations: Relations) -> None:
    """Register the relations as temporary views, along with the ``functions/rules.sql`` functions.

    Catalyst inlines the functions, so they add no overhead. This also configures the session's
    variant parsing to keep the last value of a duplicate key, consistent with the archive.
    """
    with _REGISTRATION_LOCK:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        for name, definition in _load_function_definitions().items():
            if not spark.catalog.functionExists(name):
                spark.sql(definition)
        for name, build in relations.items():
            build().createOrReplaceTempView(name)


def run_query(spark: SparkSession, relations: Relations, statement: str) -> DataFrame:
    """Register the relations a statement references and resolve it against them. Thread-safe."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    with _REGISTRATION_LOCK:
        register(
            spark, {name: build for name, build in relations.items() if name in tokens}
        )
        return spark.sql(statement)


def _build_document_views(
    get_raw: Callable[[], DataFrame], get_variants: Callable[[], DataFrame]
) -> dict:
    def build_matches_view() -> DataFrame:
        documents = parse_documents(get_variants())
        json_columns = {"json"} & set(documents.columns)
        return documents.select(
            "log_id",
            "stored_at",
            *json_columns,
            F.struct(*_DOCUMENT_SCHEMA.names).alias("doc"),
        )

    return {
        "logs_raw": get_variants,
        "matches": build_matches_view,
        "log_medic_stats": lambda: players.medic_facts(get_raw()),
        "log_player_names": lambda: players.name_facts(get_raw()),
        "log_class_stats": lambda: players.medic_outcome_facts(get_raw()),
        "log_map_stats": lambda: matches.match_facts(get_raw()),
    }


def _load_function_definitions() -> dict[str, str]:
    script = (
        resources.files("matchvault.functions").joinpath("rules.sql").read_text("utf-8")
    )
    script = script.format(
        doc=_DOCUMENT_SCHEMA.simpleString(),
        teams=",".join(TEAMS),
        classes=",".join(CLASSES),
        old_key=OLD_KEY_PATTERN,
        version_suffix=VERSION_SUFFIX_PATTERN,
        stopwatch=STOPWATCH_PATTERN,
        **{metric.name: metric for metric in METRICS},
    )
    return {
        match[1]: match[0]
        for match in re.finditer(r"CREATE .*? FUNCTION (\w+)[^;]*", script)
    }
