"""The match document archive and the quarantine table for rejected responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.functions.buckets import OUTER_BUCKET, bucket, bucket_column_name
from matchvault.operators.frontier import get_last_archived_id
from matchvault.operators.id_sets import IdSet, build_in_predicate, between_ids
from matchvault.operators.joins import broadcast_if_small, latest_per_key
from matchvault.operators.lookups import INDEX_FIELDS, index_columns, with_index_columns
from matchvault.sources.documents import with_variant
from matchvault.sources.tables import SCHEMAS
from matchvault.storage import files
from matchvault.storage.merged import bloom_filter_options
from matchvault.storage.table import (
    NEVER_WRITTEN,
    ReadFilter,
    PartitionedTable,
    Table,
    all_rows,
)

_COLUMNS = ("log_id", "body", "stored_at", "revision_id")
_STORED_COLUMNS = (*_COLUMNS, *INDEX_FIELDS)
_INDEX_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in INDEX_FIELDS.items()
)
_STORED_SCHEMA = f"{SCHEMAS['logs_raw']}, revision_id bigint, {_INDEX_SCHEMA}"
_QUARANTINE_SCHEMA = (
    "log_id bigint, fetched_at timestamp_ntz, body string, reason string"
)
# About 100 MB of documents.
_IDS_PER_RANGE = 25_000
# Batches with at most this many id spans skip repartitioning: they touch few enough buckets for
# every task to write to all of them.
_COMPACT_BATCH_SPANS = 20


class Archive:
    """One document per match, partitioned into buckets of ``bucket_width`` ids (default 1 million).

    Appends and revisions are stored as numbered batches, and neither rewrites existing matches.
    Each revision keeps the document it replaced, so :meth:`changes_since` can report exactly what
    an aggregate must add and retract. A deleted match remains as a tombstone with a null body,
    which prevents it from being fetched again. Each document is stored with the :meth:`index`
    columns and, after :meth:`store_variants`, its parsed variant.

    ``base`` is an existing, immutable table of matches that seeds the archive. It is read in place
    until :meth:`load_base` or :meth:`compact` copies it in. The bucket width and the base (if given
    as a path) are persisted, so the archive can be reopened from its location alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | str | None = None,
        bucket_width: int | None = None,
    ):
        if not isinstance(base, DataFrame):
            base_path = base and files.qualified_path(spark, base)
            stored_base_path = files.read_or_create_text_file(
                spark, f"{path}/_base", base_path
            )
            base = base_path or stored_base_path
        is_new = bucket_width and not files.exists(spark, f"{path}/matches")
        width = files.read_or_create_text_file(
            spark, f"{path}/_width", str(bucket_width) if is_new else None
        )
        self.bucket_width = int(width or OUTER_BUCKET)
        if bucket_width not in (None, self.bucket_width):
            raise ValueError(f"{path} has buckets of {self.bucket_width} ids")
        self.path = path
        self._spark = spark
        self._base = base
        self._bucket = bucket_column_name(self.bucket_width)
        self._open(has_variants=files.exists(spark, f"{path}/_variants"))

    @property
    def version(self) -> int:
        """The number of batches applied."""
        return max(0, self._matches.version, self._revisions.version)

    @property
    def is_loaded(self) -> bool:
        """Whether all matches are stored in the archive itself, and so have stored index columns."""
        return self._base is None or self._matches.replaced_at != NEVER_WRITTEN

    def read(self, id_set: IdSet | None = None) -> DataFrame:
        """Return current ``(log_id, body, stored_at, revision_id)`` rows, optionally filtered by id."""
        return self._current(id_set.pick if id_set else all_rows).dropna(subset="body")

    def read_range(self, first: int, last: int) -> DataFrame:
        """Return the current matches in an inclusive id range, scanning only its buckets."""
        return self._current(lambda df: between_ids(df, first, last)).dropna(
            subset="body"
        )

    def with_variants(self, columns: Sequence[str] = _COLUMNS) -> DataFrame:
        """Return the given :meth:`read` columns and the ``json`` variant, parsing it if not stored."""
        if not self._has_variants:
            return with_variant(self.read()).select(*columns, "json")
        # Filter out deleted matches on an index column to avoid reading the body.
        stored = self._current(columns=[*columns, "json", "players"])
        return stored.dropna(subset="players").drop("players")

    def index(self) -> DataFrame:
        """Return the :func:`lookups.build_match_index` rows without reading stored documents."""
        return self._current(columns=["log_id", *INDEX_FIELDS]).dropna(subset="players")

    def having(self, field: str, value: str) -> DataFrame:
        """Return the matches whose index ``field`` equals ``value``, without parsing the others."""
        matches = self._current(columns=[*_COLUMNS, field]).where(F.col(field) == value)
        return matches.drop(field)

    def ids(self, id_set: IdSet | None = None) -> DataFrame:
        """Return the ids that were ever archived, including those of deleted matches."""
        return self._unrevised(id_set.pick if id_set else all_rows, ["log_id"])

    def arrivals(self, first: int, last: int) -> DataFrame:
        """Return ``(log_id, stored_at)`` for an inclusive id range, including deleted matches."""
        return self._unrevised(
            lambda df: between_ids(df, first, last), ["log_id", "stored_at"]
        )

    def last_id(self) -> int:
        """Return the highest id ever archived, or 0. Scans the last bucket and any unloaded base."""
        last_bucket = sorted(map(int, self._matches.partitions()))[-1:]
        ids = (
            self._matches.read()
            .where(build_in_predicate(self._bucket, last_bucket))
            .select("log_id")
        )
        base = self._unloaded_base()
        return get_last_archived_id(
            ids if base is None else ids.union(base.select("log_id"))
        )

    def append(self, documents: DataFrame, id_set: IdSet | None = None) -> None:
        """Append the documents whose ids were never archived. Expects one document per id.

        Pass an ``id_set`` that covers their ids to avoid an extra scan. Documents that already
        have index columns are not parsed again.
        """
        id_set = id_set or IdSet.of(documents)
        if id_set.count:
            existing_ids = broadcast_if_small(self.ids(id_set), id_set.count)
            index_cols = index_columns(documents)
            new_df = _with_null_revision(documents, *index_cols).join(
                existing_ids, "log_id", "left_anti"
            )
            new_df = new_df if index_cols else with_index_columns(new_df)
            new_df = (
                _repartition_by_id_range(new_df)
                if len(id_set.spans) > _COMPACT_BATCH_SPANS
                else new_df
            )
            self._matches.append(self._by_bucket(new_df), self.version + 1)

    def revise(self, revisions: DataFrame) -> None:
        """Apply each archived match's latest revision if it is newer than the one last applied."""
        id_set = IdSet.of(revisions)
        if not id_set.count:
            return
        incoming = revisions.select("log_id", "revision_id", "body")
        current = self._current(id_set.pick).selectExpr(
            "log_id", "stored_at", "body AS previous_body", "revision_id AS applied"
        )
        applied_revision = F.col("applied")
        changes = with_index_columns(
            latest_per_key(incoming, ["log_id"], "revision_id")
            .join(current, "log_id")
            .where(
                applied_revision.isNull() | (F.col("revision_id") > applied_revision)
            )
        )
        changes = self._to_store(changes.select(*_STORED_COLUMNS, "previous_body"))
        self._revisions.append(changes, self.version + 1)

    def remembers_since(self, version: int) -> bool:
        """Return whether all batches after ``version`` are guaranteed to still be retained."""
        return version >= max(0, self._matches.replaced_at)

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame | None]:
        """Return the documents added after ``version`` and those removed (None if no revisions)."""
        added = self._matches.appended_since(version).select("log_id", "body")
        if self._revisions.version <= version:
            return added, None
        revised = self._revisions.appended_since(version)
        removed = revised.select("log_id", F.col("previous_body").alias("body"))
        return (
            added.unionByName(revised.select("log_id", "body").dropna()),
            removed.dropna(),
        )

    def load_base(self) -> None:
        """Copy the base table into the archive if it hasn't been loaded yet."""
        if self._matches.replaced_at == NEVER_WRITTEN:
            self.compact()

    def store_variants(self) -> None:
        """Also store each full document as a parsed variant. Loads or rewrites all buckets once."""
        if self._has_variants:
            return
        rewritten = self._by_bucket(
            _repartition_by_id_range(self._current(columns=_STORED_COLUMNS))
        )
        self._matches.replace(with_variant(rewritten), self.version)
        files.read_or_create_text_file(self._spark, f"{self.path}/_variants", "json")
        self._open(has_variants=True)

    def compact(self, batch_threshold: int = 0) -> None:
        """Merge uncompacted batches into their buckets if there are more than ``batch_threshold``.

        Each bucket with appends or revisions is rewritten as one table. The others are untouched.
        """
        compacted_at = self._matches.replaced_at
        if self.version - compacted_at <= batch_threshold:
            return
        revised = self._revisions.appended_since(compacted_at)
        revised_buckets = (
            revised.select(bucket(F.col("log_id"), self.bucket_width))
            .distinct()
            .collect()
        )
        changed_buckets = [
            *map(int, self._matches.unmerged()),
            *(value for (value,) in revised_buckets),
        ]

        def filter_changed_buckets(df: DataFrame) -> DataFrame:
            has_buckets = self._bucket in df.columns
            return (
                df.where(build_in_predicate(self._bucket, changed_buckets))
                if has_buckets
                else df
            )

        merged = self._current(filter_changed_buckets, _STORED_COLUMNS)
        self._matches.replace(
            self._by_bucket(_repartition_by_id_range(merged)), self.version
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders made obsolete by compaction."""
        revision_folders = self._revisions.folders_until(self._matches.replaced_at)
        return self._matches.superseded_folders() + revision_folders

    def _open(self, has_variants: bool) -> None:
        self._has_variants = has_variants
        schema = f"{_STORED_SCHEMA}, json variant" if has_variants else _STORED_SCHEMA
        table_args = (
            f"{schema}, {self._bucket} bigint",
            self._bucket,
            bloom_filter_options("log_id"),
        )
        self._matches = PartitionedTable(
            self._spark, f"{self.path}/matches", *table_args
        )
        revision_schema = f"{schema}, previous_body string"
        self._revisions = Table(self._spark, f"{self.path}/revisions", revision_schema)

    def _to_store(self, df: DataFrame) -> DataFrame:
        return with_variant(df) if self._has_variants else df

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(
            self._bucket, bucket(F.col("log_id"), self.bucket_width)
        )
        return self._to_store(bucketed.sortWithinPartitions(self._bucket, "log_id"))

    def _unloaded_base(self) -> DataFrame | None:
        if self.is_loaded:
            return None
        if isinstance(self._base, str):
            self._base = self._spark.read.schema(SCHEMAS["logs_raw"]).parquet(
                self._base
            )
        return self._base

    def _unrevised(self, read_filter: ReadFilter, columns: Sequence[str]) -> DataFrame:
        stored = read_filter(self._matches.read()).select(*columns)
        if (base := self._unloaded_base()) is None:
            return stored
        base = _with_null_revision(read_filter(base))
        if INDEX_FIELDS.keys() & columns:
            base = with_index_columns(base)
        return base.select(*columns).unionByName(stored)

    def _current(
        self, read_filter: ReadFilter = all_rows, columns: Sequence[str] = _COLUMNS
    ) -> DataFrame:
        """Return ``columns`` of each match's latest row, applying ``read_filter`` to every source."""
        compacted_at = self._matches.replaced_at
        stored = self._unrevised(read_filter, columns)
        if self._revisions.version <= compacted_at:
            return stored
        revised = self._revisions.appended_since(compacted_at)
        revised_ids = broadcast_if_small(revised.select("log_id"), revised.count())
        candidates = read_filter(revised).select(
            *dict.fromkeys([*columns, "revision_id"])
        )
        latest = latest_per_key(candidates, ["log_id"], "revision_id").select(*columns)
        return stored.join(revised_ids, "log_id", "left_anti").unionByName(latest)


class Quarantine(Table):
    """A table of rejected responses, each with its raw body and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _QUARANTINE_SCHEMA)

    def add(self, responses: DataFrame, id_set: IdSet | None = None) -> None:
        """Append the responses that failed validation, deduplicated by ``(log_id, fetched_at)``."""
        id_set = id_set or IdSet.of(responses)
        if id_set.count:
            key = ["log_id", "fetched_at"]
            rejected = responses.dropna(subset="reason").dropDuplicates(key)
            new_df = rejected.join(id_set.pick(self.read()), key, "left_anti")
            self.append(new_df.select(*key, "body", "reason"))

    def release(self, archive: Archive) -> None:
        """Remove the quarantined responses of all matches that have been archived."""
        quarantined = self.read()
        self.replace(
            quarantined.join(archive.ids(IdSet.of(quarantined)), "log_id", "left_anti")
        )


def _with_null_revision(documents: DataFrame, *extra_cols: str) -> DataFrame:
    return documents.withColumn("revision_id", F.lit(None).cast("long")).select(
        *_COLUMNS, *extra_cols
    )


def _repartition_by_id_range(df: DataFrame) -> DataFrame:
    """Repartition rows so that each output file holds whole id ranges."""
    bucketed = df.withColumn("run", bucket(F.col("log_id"), _IDS_PER_RANGE))
    return bucketed.hint("rebalance", "run").drop("run")
