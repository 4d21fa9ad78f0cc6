"""The three running totals: per medic, per player name and per map.

All measures are additive, so totals of any two sets of matches can be added or subtracted. Full
builds, batch merges, revisions and streams all rely on this property.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.classes import CLASS_COLUMNS
from matchvault.functions.numbers import WIDE_DECIMAL, safe_divide
from matchvault.functions.players import medic_entries
from matchvault.operators.joins import union_all
from matchvault.operators.matches import MATCH_FACT_FIELDS, match_facts
from matchvault.operators.ordering import top_rows
from matchvault.operators.players import (
    MEDIC_FIELDS,
    NAME_FIELDS,
    medic_facts,
    used_names,
)
from matchvault.sources.documents import parse_documents


class Rate(NamedTuple):
    """A column that divides one measure by another."""

    name: str
    of: str
    per: str


@dataclass(frozen=True)
class Totals:
    """The definition of a totals table, which is stored as ``name`` and reported as ``title``.

    ``contributions`` returns the ``measures`` per ``log_id`` and ``keys``, reading only ``fields``
    from the documents. The first measure is the row count, and the last is the duration in seconds.
    ``rates`` are ratios of two measures, recomputed whenever the sums change.

    The ``unchecked`` measures can hold any 64-bit value from a document. To avoid overflow, they
    are summed and stored as wide decimals, and cast to bigint only in :meth:`for_readers`.
    """

    name: str
    title: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    fields: tuple[str, ...]
    contributions: Callable[[DataFrame], DataFrame]
    unchecked: tuple[str, ...]
    rates: tuple[Rate, ...] = ()

    @property
    def counter(self) -> str:
        """The measure that counts a key's matches."""
        return self.measures[0]

    @property
    def metrics(self) -> tuple[str, ...]:
        """The names of all measures and rates."""
        return *self.measures, *[rate.name for rate in self.rates]

    @property
    def schema(self) -> str:
        """The stored table's schema as a DDL string."""
        return ", ".join(
            [f"{key} string" for key in self.keys]
            + [f"{measure} {self._stored_type(measure)}" for measure in self.measures]
            + [f"{rate.name} double" for rate in self.rates]
        )

    def label(self) -> list[Column]:
        """Return ``totals``, ``total_key`` and ``name``, which identify a row across all tables."""
        key, name, *_ = *map(F.col, self.keys), F.lit(""), F.lit("")
        return [
            F.lit(self.title).alias("totals"),
            key.alias("total_key"),
            name.alias("name"),
        ]

    def of(self, matches: DataFrame) -> DataFrame:
        """Compute the reader-facing totals for the given matches."""
        return self.for_readers(self.to_store(matches))

    def to_store(self, matches: DataFrame) -> DataFrame:
        """Compute the totals for the given matches in the storage :attr:`schema`."""
        return self.with_rates(self.change(matches))

    def for_readers(self, sums: DataFrame) -> DataFrame:
        """Cast any wide decimal sums present to bigint. Values that overflow become null."""
        wide_columns = [name for name in self.unchecked if name in sums.columns]
        return sums.withColumns(
            {name: F.col(name).try_cast("bigint") for name in wide_columns}
        )

    def page(
        self, sums: DataFrame, metric: str, size: int, offset: int = 0
    ) -> DataFrame:
        """Return a reader-facing page by descending ``metric``. ``place`` uses the exact sums."""
        return self.for_readers(top_rows(sums, metric, self.keys, size, offset))

    def has_overflowed(self) -> Column:
        """Return whether any sum in a row overflows a bigint."""
        conditions = [
            f"{name} < {-(2**63)} OR {name} > {2**63 - 1}" for name in self.unchecked
        ]
        return F.expr(" OR ".join(conditions))

    def has_moved(self) -> Column:
        """Return whether a row from :meth:`change` has any nonzero delta."""
        return F.expr(" OR ".join(f"{name} != 0" for name in self.measures))

    def with_rates(self, sums: DataFrame, exact: bool = False) -> DataFrame:
        """Add the rate columns derived from the measures, as decimals if ``exact`` is set."""
        rates = {
            name: safe_divide(F.col(num), F.col(den), exact)
            for name, num, den in self.rates
        }
        return sums.withColumns(rates)

    def change(self, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Compute the per-key deltas from adding some documents and removing others."""

        def to_deltas(matches: DataFrame, sign: str) -> DataFrame:
            amounts = [
                f"{sign}CAST({m} AS {self._stored_type(m)}) AS {m}"
                for m in self.measures
            ]
            return self.contributions(matches).selectExpr(*self.keys, *amounts)

        deltas = to_deltas(added, "")
        if removed is not None:
            deltas = deltas.unionByName(to_deltas(removed, "-"))
        return self._add_up(deltas)

    def merge(self, sums: DataFrame) -> DataFrame:
        """Aggregate sums and their deltas by key, dropping keys whose match count is zero."""
        return self.with_rates(self._add_up(sums).where(F.col(self.counter) != 0))

    def with_outcome(self, after: DataFrame, before: DataFrame) -> DataFrame:
        """Mark each row of ``after`` as inserted, updated or unchanged by newly added matches."""
        previous_counts = before.select(*self.keys, F.col(self.counter).alias("before"))
        outcome = (
            F.when(F.col("before").isNull(), "inserted")
            .when(F.col("before") == F.col(self.counter), "unchanged")
            .otherwise("updated")
        )
        joined = after.join(previous_counts, list(self.keys), "left")
        return joined.select(*after.columns, outcome.alias("outcome"))

    def _stored_type(self, measure: str) -> str:
        return WIDE_DECIMAL if measure in self.unchecked else "bigint"

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = [F.expr(f"sum({measure}) AS {measure}") for measure in self.measures]
        return df.groupBy(*self.keys).agg(*sums)


def _medic_contributions(matches: DataFrame) -> DataFrame:
    return medic_facts(matches).selectExpr(
        "log_id",
        "steam_id",
        "1L AS games",
        "heals",
        "drops",
        "ubers",
        "length AS medic_time",
    )


def _alias_contributions(matches: DataFrame) -> DataFrame:
    return used_names(matches).selectExpr(
        "log_id", "steam_id", "name", "1L AS count", "coalesce(length, 0) AS use_time"
    )


def _map_contributions(matches: DataFrame) -> DataFrame:
    # The existing map totals have the red and blue midfights swapped, and downstream readers
    # depend on that. See maps.corrected_results for the correct values.
    column_mapping = {
        "midfight_red": "midfight_blue",
        "midfight_blue": "midfight_red",
        "length": "play_time",
    }
    facts = match_facts(matches).where(F.col("map") != "")
    return facts.selectExpr(
        "1L AS count",
        *[f"{name} AS {column_mapping.get(name, name)}" for name in facts.columns],
    )


def _global_contributions(matches: DataFrame) -> DataFrame:
    def sum_measure(measure: str) -> Column:
        values = F.array_compact(F.col("medics")[measure])
        return F.aggregate(
            values, F.lit(0).cast(WIDE_DECIMAL), lambda total, value: total + value
        )

    games = F.size("medics")
    parsed = parse_documents(matches, MEDIC_FIELDS)
    return parsed.withColumn("medics", medic_entries(F.col("players"))).select(
        "log_id",
        games.cast("long").alias("games"),
        *[sum_measure(measure).alias(measure) for measure in ("drops", "ubers")],
        (F.col("info.total_length").cast(WIDE_DECIMAL) * games).alias("medic_time"),
    )


MEDIC_TOTALS = Totals(
    name="medic_stats",
    title="medic_totals",
    keys=("steam_id",),
    measures=("games", "heals", "drops", "ubers", "medic_time"),
    fields=MEDIC_FIELDS,
    contributions=_medic_contributions,
    unchecked=("heals", "drops", "ubers", "medic_time"),
    rates=(
        Rate("dpu", of="drops", per="ubers"),
        Rate("dps", of="drops", per="medic_time"),
        Rate("dpg", of="drops", per="games"),
    ),
)
ALIAS_TOTALS = Totals(
    name="player_names",
    title="alias_totals",
    keys=("steam_id", "name"),
    measures=("count", "use_time"),
    fields=NAME_FIELDS,
    contributions=_alias_contributions,
    unchecked=("use_time",),
)
MAP_TOTALS = Totals(
    name="map_stats",
    title="map_totals",
    keys=("map",),
    measures=(
        "count",
        "red_wins",
        "blue_wins",
        "red_score",
        "blue_score",
        "midfight_blue",
        "midfight_red",
        *CLASS_COLUMNS,
        "play_time",
    ),
    fields=MATCH_FACT_FIELDS,
    contributions=_map_contributions,
    unchecked=("red_score", "blue_score", "play_time"),
)
ALL_TOTALS = (MEDIC_TOTALS, ALIAS_TOTALS, MAP_TOTALS)
# Sums over all medics. These are rolled up from the medic totals rather than updated per batch.
GLOBAL_TOTALS = Totals(
    name="global_stats",
    title="global_totals",
    keys=(),
    measures=("games", "drops", "ubers", "medic_time"),
    fields=MEDIC_FIELDS,
    contributions=_global_contributions,
    unchecked=("drops", "ubers", "medic_time"),
)


def combine_totals(
    tables: Mapping[Totals, DataFrame], *passthrough_columns: str
) -> DataFrame:
    """Union several totals tables into a common schema with matches, seconds and nullable drops.

    The ``passthrough_columns`` must exist in every table and come first in the output.
    """

    def to_common_schema(totals: Totals, df: DataFrame) -> DataFrame:
        drops = (
            F.col("drops") if "drops" in totals.measures else F.lit(None).cast("long")
        )
        matches, *_, seconds = map(F.col, totals.measures)
        return totals.for_readers(df).select(
            *passthrough_columns,
            *totals.label(),
            matches.alias("matches"),
            seconds.alias("seconds"),
            drops.alias("drops"),
        )

    return union_all(to_common_schema(*table) for table in tables.items())
