"""Storage for the folder tree of extracted text logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.functions.buckets import (
    INNER_BUCKET,
    OUTER_BUCKET,
    bucket,
    bucket_column_name,
)
from matchvault.operators import text_logs
from matchvault.operators.id_sets import IdSet
from matchvault.operators.joins import (
    broadcast_if_small,
    latest_per_key,
    skew_safe_join,
    union_all,
)
from matchvault.session import materialize
from matchvault.sources import zips
from matchvault.sources.zips import REQUEST_KEY
from matchvault.storage.files import arrow_uri
from matchvault.storage.table import NEVER_WRITTEN, ReadFilter, Table, all_rows

_FILE_KEY = [*REQUEST_KEY, "member"]
_BUCKET = bucket_column_name(OUTER_BUCKET)


class TextLogTree:
    """The files of each match's latest valid zip, at ``<root>/<million>/<thousand>/<member>``.

    These folders contain only extracted files. Matches in the same folder share a namespace, and
    :func:`text_logs.resolve_file_paths` resolves name collisions. When a newer zip replaces an
    older one, the old files are moved to ``_superseded``.

    The ``_downloads`` table records every download seen, valid or not, and ``_renamed`` records
    every file that is not at its default path, so jobs never have to list the tree.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root_uri = arrow_uri(spark, root)
        self._downloads = Table(
            spark,
            f"{root}/_downloads",
            f"{zips.INSPECTED_SCHEMA}, {_BUCKET} bigint",
            [_BUCKET],
        )
        self._renamed = Table(
            spark, f"{root}/_renamed", f"{zips.RENAMED_SCHEMA}, batch bigint"
        )

    def unpack(self, downloads: DataFrame) -> None:
        """Validate new downloads and extract those that are now a match's latest valid zip.

        Files are written before metadata, so an interrupted run can be retried with the same input.
        """
        new_downloads = materialize(
            zips.inspect_zips(downloads).dropDuplicates(REQUEST_KEY)
        )
        if self._downloads.version == NEVER_WRITTEN:
            changes = text_logs.resolve_file_paths(
                text_logs.get_latest_valid_zips(new_downloads)
            )
            changes = changes.withColumn("lay_at", F.lit(None).cast("string"))
        else:
            folder_filter = _get_ids_in_same_folders(new_downloads).pick
            existing_downloads = folder_filter(self._downloads.read()).drop(_BUCKET)
            new_downloads = new_downloads.join(
                existing_downloads, REQUEST_KEY, "left_anti"
            )
            target_files = text_logs.resolve_file_paths(
                text_logs.get_latest_valid_zips(
                    existing_downloads.unionByName(new_downloads)
                )
            )
            changes = _get_path_changes(self.files(folder_filter), target_files)
        renamed_df = self._carry_out(materialize(changes), downloads)
        batch_id = F.lit(self._renamed.version + 1).cast("long")
        self._renamed.append(renamed_df.withColumn("batch", batch_id))
        self._downloads.append(
            new_downloads.withColumn(_BUCKET, bucket(F.col("log_id"), OUTER_BUCKET))
        )

    def saved(self, row_filter: ReadFilter = all_rows) -> DataFrame:
        """Return the fetch time, ``files`` and ``folder`` of each match's latest valid zip."""
        return text_logs.get_latest_valid_zips(row_filter(self._downloads.read()))

    def files(self, row_filter: ReadFilter = all_rows) -> DataFrame:
        """Return each file in the latest valid zips, with its root-relative ``saved_as`` path."""
        members_df = self.saved(row_filter).select(
            *REQUEST_KEY, "folder", F.inline("files")
        )
        renamed_df = latest_per_key(
            row_filter(self._renamed.read()), _FILE_KEY, "batch"
        ).drop("batch")
        joined_df = members_df.join(renamed_df, _FILE_KEY, "left")
        return joined_df.withColumn("saved_as", F.coalesce("saved_as", _default_path()))

    def renamed_files(self) -> DataFrame:
        """Return the files saved at a fallback path because their default path was unavailable."""
        renamed_df = self.files().where(F.col("saved_as") == text_logs.fallback_path())
        return renamed_df.select(*_FILE_KEY, "saved_as")

    def bad_zips(self) -> DataFrame:
        """Return the downloads that could not be extracted, with their errors."""
        return (
            self._downloads.read()
            .where(~text_logs.is_valid_zip())
            .select(*REQUEST_KEY, "error")
        )

    def missing(self, archived_ids: DataFrame) -> DataFrame:
        """Return archived or downloaded ids with no valid zip, with their attempts and reason."""
        return text_logs.missing_text_logs(archived_ids, self._downloads.read())

    def compact(self, max_deltas: int = 0) -> None:
        """Compact each metadata table that has more than ``max_deltas`` deltas."""
        self._downloads.compact(max_deltas)
        self._renamed.compact(
            max_deltas, lambda df: latest_per_key(df, _FILE_KEY, "batch")
        )

    def _carry_out(self, changes: DataFrame, downloads: DataFrame) -> DataFrame:
        """Move existing files eagerly. New files are only written when the result is evaluated."""
        is_new = F.col("lay_at").isNull()
        targets_fallback = F.col("saved_as").endswith(text_logs.fallback_path())
        # Move in two phases so that paths are freed before other files reuse them.
        phases = [~is_new & targets_fallback, ~is_new & ~targets_fallback]
        *move_counts, new_file_count = changes.agg(
            *map(F.count_if, [*phases, is_new])
        ).first()
        moved_dfs = [
            materialize(zips.move_files(changes.where(phase), self.root_uri))
            for phase, count in zip(phases, move_counts)
            if count
        ]
        path_override = F.when(
            F.col("saved_as") != _default_path(), F.struct("position", "saved_as")
        )
        override_map = F.map_from_entries(F.collect_list(path_override)).alias(
            "elsewhere"
        )
        selected_zips = (
            changes.where(is_new).groupBy(*REQUEST_KEY, "folder").agg(override_map)
        )
        zips_to_extract = skew_safe_join(
            downloads, broadcast_if_small(selected_zips, new_file_count), REQUEST_KEY
        )
        return union_all([*moved_dfs, zips.save_zips(zips_to_extract, self.root_uri)])


def _default_path() -> Column:
    return F.concat_ws("/", "folder", "member")


def _get_ids_in_same_folders(df: DataFrame) -> IdSet:
    bucket_start = F.col("first")
    max_offset = INNER_BUCKET - 1
    folders = df.select(bucket(F.col("log_id"), INNER_BUCKET).alias("first")).distinct()
    # Bucketing truncates toward zero, so offsets extend away from zero (both ways for bucket 0).
    offsets = F.sequence(
        -max_offset * (bucket_start <= 0).cast("int"),
        max_offset * (bucket_start >= 0).cast("int"),
    )
    ids = F.explode(
        F.transform(offsets, lambda offset: F.try_add(bucket_start, offset))
    ).alias("log_id")
    return IdSet.of(folders.select(ids).dropna())


def _get_path_changes(current_files: DataFrame, target_files: DataFrame) -> DataFrame:
    """Return the files whose path changes from ``lay_at`` (null for new files) to ``saved_as``."""
    current_paths = current_files.select(
        *_FILE_KEY, "folder", F.col("saved_as").alias("lay_at")
    )
    superseded_path = F.concat_ws(
        "/", F.lit(zips.SUPERSEDED), text_logs.fallback_path()
    )
    return (
        target_files.join(current_paths, [*_FILE_KEY, "folder"], "full")
        .withColumn("saved_as", F.coalesce("saved_as", superseded_path))
        .where(~F.col("saved_as").eqNullSafe(F.col("lay_at")))
    )
