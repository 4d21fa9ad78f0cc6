"""Filter a large table by a set of string keys, such as player ids or names."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.session import materialize_and_count

# Maximum keys pushed down to the Parquet reader, which checks them against each row group's range,
# dictionary and Bloom filter. Larger sets would prune few row groups, so they use a join instead.
MAX_LISTED_KEYS = 500


@dataclass(frozen=True)
class KeySet:
    """A column's distinct ``keys``, their ``count`` and, if few, an IN predicate (``listed``)."""

    keys: DataFrame
    count: int
    listed: Column | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a set from a column's distinct non-null values, reading ``df`` once."""
        keys, count = materialize_and_count(df.select(column).dropna().distinct())
        if count > MAX_LISTED_KEYS:
            return cls(keys, count, None)
        return cls(keys, count, F.col(column).isin([key for (key,) in keys.collect()]))

    def pick(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, matching on the column of the same name."""
        return (
            self._join(df, "left_semi")
            if self.listed is None
            else df.where(self.listed)
        )

    def omit(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return (
            self._join(df, "left_anti")
            if self.listed is None
            else df.where(~self.listed)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(self.keys, self.count)
        return skew_safe_join(df, keys, keys.columns, how).select(*df.columns)
