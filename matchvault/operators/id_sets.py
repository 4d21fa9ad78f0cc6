"""Filter a large table by match id without a full scan or shuffle."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.functions.buckets import bucket, parse_bucket_sizes
from matchvault.operators.joins import is_broadcastable, skew_safe_join
from matchvault.session import materialize_and_count

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
# Maximum number of id ranges worth pushing down to the Parquet reader.
MAX_SPANS = 256
# Maximum number of individual ids worth checking against each row group's Bloom filter.
MAX_LISTED_IDS = 5_000
# A batch is summarized by its min and max id per bucket of this size, which spans a few row groups.
_IDS_PER_BUCKET = 50_000

Span = tuple[int, int]


def between_ids(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Filter rows to an inclusive id range, pruning buckets and row groups outside it."""
    for column, size in parse_bucket_sizes(rows.columns).items():
        rows = rows.where(
            _build_span_predicate(
                column, [(_bucket_start(first, size), _bucket_start(last, size))]
            )
        )
    return rows.where(_build_span_predicate("log_id", [(first, last)]))


def build_in_predicate(column: str, values: Iterable[int]) -> str:
    """Build an IN predicate as a SQL string, so any number of integers takes one JVM call."""
    literals = ", ".join(f"{value:d}L" for value in sorted(set(values)))
    return f"{column} IN ({literals})" if literals else "false"


@dataclass(frozen=True)
class IdSet:
    """The ids in a batch, the id ranges (``spans``) covering them, and its row ``count``."""

    ids: DataFrame
    spans: Sequence[Span]
    count: int

    @classmethod
    def of(cls, batch: DataFrame) -> Self:
        """Build a set from a batch's ``log_id`` values. Each ``pick`` may re-read the batch."""
        buckets = batch.groupBy(bucket(F.col("log_id"), _IDS_PER_BUCKET))
        bucket_stats = buckets.agg(
            F.min("log_id"), F.max("log_id"), F.count("*")
        ).collect()
        spans = sorted((first, last) for _, first, last, _ in bucket_stats)
        return cls(
            batch.select("log_id"), spans, sum(count for *_, count in bucket_stats)
        )

    @classmethod
    def of_scattered(cls, rows: DataFrame) -> Self:
        """Build a set from sparse ids, e.g. a player's matches. Small sets get one span per id."""
        ids, count = materialize_and_count(rows.select("log_id").distinct())
        if count > MAX_LISTED_IDS:
            return cls.of(ids)
        return cls(ids, sorted((log_id, log_id) for (log_id,) in ids.collect()), count)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return rows whose id is in the set, scanning only the buckets that contain those ids.

        Rows are shuffled only if the set is too large to broadcast.
        """
        for column, size in parse_bucket_sizes(rows.columns).items():
            bounds = [
                (_bucket_start(first, size), _bucket_start(last, size))
                for first, last in self.spans
            ]
            bucket_starts = (
                n for first, last in bounds for n in range(first, last + 1, size)
            )
            rows = rows.where(build_in_predicate(column, bucket_starts))
        candidates = rows.where(
            _build_span_predicate("log_id", _merge_spans(self.spans))
        )
        if all(first == last for first, last in self.spans):
            return candidates.where(
                build_in_predicate("log_id", (first for first, _ in self.spans))
            )
        if is_broadcastable(self.count):
            return candidates.join(F.broadcast(self.ids), "log_id", "left_semi")
        return skew_safe_join(
            candidates, self.ids.distinct().hint("merge"), "log_id", "left_semi"
        )


def _bucket_start(log_id: int, size: int) -> int:
    return log_id - log_id % (size if log_id >= 0 else -size)


def _merge_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge spans into at most ``MAX_SPANS`` covering ranges, preserving the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    splits = sorted({0, *indices_by_gap[: MAX_SPANS - 1], len(spans)})
    return [
        (spans[start][0], spans[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]


def _build_span_predicate(column: str, spans: Sequence[Span]) -> str:
    return (
        " OR ".join(f"{column} >= {a:d} AND {column} <= {b:d}" for a, b in spans)
        or "false"
    )
