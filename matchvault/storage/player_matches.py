"""Storage for the player-to-match lookup table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.key_sets import KeySet
from matchvault.operators.lookups import player_appearances
from matchvault.storage.archive import Archive
from matchvault.storage.merged import bloom_filter_options
from matchvault.storage.table import Table

# Target row count per output partition, on the order of a hundred megabytes.
ROWS_PER_PARTITION = 20_000_000

_COLUMNS = ("steam_id", "log_id", "player_key", "is_first", "is_medic")
_STORED_SCHEMA = (
    "steam_id string, log_id bigint, player_key string, is_first boolean, is_medic boolean, "
    "sign bigint, part bigint"
)
_TYPICAL_PLAYERS_PER_MATCH = 16
_MIN_FULL_WRITE_PARTITIONS = 16
_PARTITION_COUNTS = [2**exponent for exponent in range(15)]


class PlayerMatches:
    """The :func:`lookups.player_appearances` of an archive, hash-partitioned by player.

    A batch appends rows for its matches with ``sign`` 1, and retractions for the documents it
    replaced with ``sign`` -1. All of a player's rows are therefore stored under that player's hash,
    and a revision that does not change the roster adds no rows.

    Each write uses a power-of-two partition count based on its size, so small batches produce few
    files. With ``n`` partitions, hash ``h`` maps to partition ``n + h mod n``. Partition ids never
    overlap between counts, so a lookup reads one partition per write without knowing that write's
    partition count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, _STORED_SCHEMA, ["part"], bloom_filter_options("steam_id")
        )

    @property
    def version(self) -> int:
        """The archive version that the table reflects."""
        return self._table.version

    def read(self, players: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``players`` using partition pruning."""
        df = self._table.read()
        if players:
            partition_count = F.explode(F.lit(_PARTITION_COUNTS)).alias("count")
            partitions_df = (
                players.keys.select("steam_id", partition_count)
                .select(_partition_column(F.col("count")))
                .distinct()
            )
            # Dynamic partition pruning only applies if the other side of the join has a filter.
            partitions_df = F.broadcast(partitions_df.where(F.col("part") > 0))
            df = players.pick(df.join(partitions_df, "part", "left_semi"))
        has_deltas = self._table.replaced_at < self.version
        return (_net_appearances(df) if has_deltas else df).select(*_COLUMNS)

    def catch_up(self, archive: Archive) -> None:
        """Apply new archive batches. Only a new or long-stale table needs a full rebuild."""
        current_version = self.version
        target_version = archive.version
        if current_version >= target_version:
            return
        if archive.remembers_since(current_version):
            added, removed = archive.changes_since(current_version)
            delta_df = _signed_appearances(added, 1)
            if removed is not None:
                delta_df = _net_appearances(
                    delta_df.union(_signed_appearances(removed, -1))
                )
            self._table.append(
                _repartition_for_write(
                    delta_df, added.count() * _TYPICAL_PLAYERS_PER_MATCH, 1
                ),
                target_version,
            )
        else:
            estimated_rows = archive.ids().count() * _TYPICAL_PLAYERS_PER_MATCH
            self._table.replace(
                _repartition_for_write(
                    _signed_appearances(archive.read(), 1), estimated_rows
                ),
                target_version,
            )

    def compact(self, max_deltas: int = 0) -> None:
        """Compact the table if it has more than ``max_deltas`` deltas."""
        self._table.compact(
            max_deltas,
            lambda df: _repartition_for_write(_net_appearances(df), df.count()),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction."""
        return self._table.superseded_folders()


def _signed_appearances(matches: DataFrame, sign: int) -> DataFrame:
    return player_appearances(matches).withColumn("sign", F.lit(sign).cast("long"))


def _net_appearances(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*_COLUMNS).agg(F.sum("sign").alias("sign")).where(F.col("sign") != 0)
    )


def _partition_column(count: Column) -> Column:
    return (count + F.pmod(F.xxhash64("steam_id"), count)).alias("part")


def _repartition_for_write(
    df: DataFrame, size: int, min_partitions: int = _MIN_FULL_WRITE_PARTITIONS
) -> DataFrame:
    """Partition and sort roughly ``size`` rows for writing, splitting skewed partitions."""
    candidate_counts = (
        n
        for n in _PARTITION_COUNTS
        if n >= max(min_partitions, size / ROWS_PER_PARTITION)
    )
    partitioned_df = df.select(
        "*", _partition_column(F.lit(next(candidate_counts, _PARTITION_COUNTS[-1])))
    )
    return partitioned_df.hint("rebalance", "part").sortWithinPartitions(
        "part", "steam_id", "log_id"
    )
