"""Report the results of backfilling gaps in the archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchvault.operators.joins import skew_safe_join, union_all
from matchvault.operators.matches import filter_named_maps
from matchvault.operators.players import (
    MEDIC_FIELDS,
    NAME_FIELDS,
    medic_facts,
    used_names,
)
from matchvault.operators.text_logs import list_zip_members
from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS, Totals
from matchvault.session import materialize
from matchvault.sources.documents import parse_documents

_COUNT_COLUMNS = (
    "text_files",
    "displaced_files",
    "medic_games",
    "alias_count",
    "map_count",
)


def report_filled_gaps(
    matches: DataFrame, zips: DataFrame, totals: Mapping[Totals, DataFrame]
) -> DataFrame:
    """Return each backfilled match's text file counts and current medic, alias and map counts.

    ``zips`` holds the latest valid zips for these matches. A file is displaced if one of these
    matches with a higher id has a file at the same path.
    """
    fields = ("info.map", *MEDIC_FIELDS, *NAME_FIELDS)
    matches = materialize(parse_documents(matches, fields).drop("body"))

    def lookup_counts(facts: DataFrame, spec: Totals, output_col: str) -> DataFrame:
        counts = totals[spec].select(*spec.keys, F.col(spec.counter).alias(output_col))
        fact_keys = facts.select("log_id", *spec.keys)
        return skew_safe_join(fact_keys, counts, list(spec.keys)).select(
            "log_id", output_col
        )

    is_displaced = F.col("log_id") < F.max("log_id").over(Window.partitionBy("path"))
    files = list_zip_members(zips).select(
        "log_id",
        F.lit(1).alias("text_files"),
        is_displaced.cast("int").alias("displaced_files"),
    )
    parts = [
        matches.select("log_id", "stored_at"),
        files,
        lookup_counts(medic_facts(matches), MEDIC_TOTALS, "medic_games"),
        lookup_counts(used_names(matches), ALIAS_TOTALS, "alias_count"),
        lookup_counts(filter_named_maps(matches, ()), MAP_TOTALS, "map_count"),
    ]
    return (
        union_all(parts, allow_missing=True)
        .groupBy("log_id")
        .agg(
            F.lit("stored").alias("status"),
            F.max("stored_at").alias("fetched_at"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS],
        )
    )


def report_unfilled_gaps(rejected_responses: DataFrame) -> DataFrame:
    """Label ids with only rejected responses: ``unanswered`` if none had a body, else ``rejected``."""
    status = F.when(F.count("body") == 0, "unanswered").otherwise("rejected")
    return rejected_responses.groupBy("log_id").agg(status.alias("status"))
