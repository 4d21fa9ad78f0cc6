"""Kill, death and damage metrics for the nine player classes."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchvault.functions.arrays import flatten_non_null, let, array_or_empty

# The playable classes, as named in the source documents.
CLASSES = (
    "scout",
    "soldier",
    "pyro",
    "demoman",
    "heavyweapons",
    "engineer",
    "medic",
    "sniper",
    "spy",
)


class Metric(NamedTuple):
    """A counter in a class entry and its plausible range for a single match."""

    name: str
    field: str
    least: int
    most: int

    def is_plausible(self, entry: Column) -> Column:
        """Check whether the entry's counter is in the plausible range; null if it is missing."""
        return entry[self.field].between(self.least, self.most)

    def counted(self, entry: Column) -> Column:
        """Return the entry's contribution to a total. Outliers are skipped, not clamped."""
        return F.when(self.is_plausible(entry), entry[self.field]).otherwise(0)


METRICS = (
    Metric("kills", "kills", -9, 99),
    Metric("deaths", "deaths", -9, 99),
    Metric("damage", "dmg", -999, 9999),
)


def class_column_name(class_type: str, metric: Metric) -> str:
    """Return a class metric's column name in match facts and map totals, e.g. ``heavy_kills``."""
    return f"{class_type.removesuffix('weapons')}_{metric.name}"


CLASS_COLUMNS = tuple(
    class_column_name(name, metric) for metric in METRICS for name in CLASSES
)


def all_class_entries(players: Column) -> Column:
    """Flatten the class entries of all players in a match into one array."""
    return flatten_non_null(F.map_values(players)["class_stats"])


def class_totals(players: Column) -> Column:
    """Sum a match's ``(kills, deaths, damage)`` per class over both teams, in ``CLASSES`` order."""
    zero_totals = F.struct(
        *[F.lit(0).cast("long").alias(metric.name) for metric in METRICS]
    )

    def add_entry(acc: Column, entry: Column) -> Column:
        return F.struct(
            *[(acc[m.name] + m.counted(entry)).alias(m.name) for m in METRICS]
        )

    def sum_class(entries: Column, class_type: Column) -> Column:
        class_entries = F.filter(entries, lambda entry: entry["type"] == class_type)
        return F.aggregate(class_entries, zero_totals, add_entry)

    return let(
        array_or_empty(all_class_entries(players)),
        lambda entries: F.transform(
            F.lit(list(CLASSES)), lambda name: sum_class(entries, name)
        ),
    )
