"""Incremental exact deduplication as a stateful stream, so that cost scales with the new files.

For every digest seen, RocksDB stores the id and location (file and row) of the first document with
that digest. The state never contains text and has no watermark, so it never expires. When a digest
recurs, both texts are read from their source files and compared byte for byte.

The state and the ledger both need every digest. To hash each text only once, a stateless stream
writes the digests to storage, and the stateful stream reads them from there.
"""

import posixpath
import re
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchvault.llm.tables import deduplicate_by_id
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.session import materialize, scratch_folder, session_settings
from matchvault.sources.tables import stream_parquet
from matchvault.storage.files import qualified_path
from matchvault.storage.table import Table
from matchvault.streaming.runner import AVAILABLE_NOW, ROCKSDB_STATE_CONFIG, Pace

TextFunction = Callable[[Column], Column]

_DOCUMENTS_SCHEMA = "doc_id long, text string"
# ``own_text`` is set only on a hash collision: same digest as the first document, different text.
_LEDGER_SCHEMA = "doc_id long, digest binary, first_id long, own_text string"
# A catch-up run processes a few large batches, so the state store need not stay loaded between them.
_CATCH_UP_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
# How often a long-running stream polls the hashing query for failure.
_WATCH_SECONDS = 10
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # lower() is many times faster than translate(), and equivalent on pure ASCII.
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


class DedupStream:
    """Groups the documents of an append-only Parquet table, in any layout, by normalised text.

    ``folder`` holds the checkpoints, including the state, and a ledger with one row per document.
    A failed run can be restarted without duplicating or losing data. Existing source files must not
    change, because the state references their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        normalise: TextFunction = ascii_lower,
        digest: TextFunction = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = folder
        self.ledger = Table(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._text = normalise(F.coalesce("text", F.lit("")))
        self._digest = digest

    def run(self, trigger: Pace = AVAILABLE_NOW) -> None:
        """Ingest new files from the source."""
        documents = stream_parquet(
            self._spark, self._source, _DOCUMENTS_SCHEMA, **trigger.batch_limit
        )
        digests = documents.where(F.col("doc_id").isNotNull()).select(
            self._digest(self._text).alias("digest"), "doc_id", _row_location()
        )
        hash_query = trigger.triggered(digests.writeStream).start(
            f"{self._folder}/digests",
            "parquet",
            checkpointLocation=f"{self._folder}/hashing",
        )
        try:
            if trigger.every_seconds is None:
                hash_query.awaitTermination()
            digest_source = (
                f"{self._folder}/digests",
                digests.schema.toNullable().toDDL(),
            )
            self._follow(
                stream_parquet(self._spark, *digest_source, **trigger.batch_limit),
                trigger,
                hash_query,
            )
        finally:
            hash_query.stop()

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every document ingested so far.

        Documents are grouped by the first document seen with their digest, except that hash
        collisions are grouped by their own text. The largest ``doc_id`` in each group is kept,
        regardless of arrival order. Texts are compared in full, and null text is treated as empty.
        Rows with a null id are dropped, duplicate ids count once, other columns are ignored, and
        empty input gives empty output.
        """
        group_key = F.struct("first_id", "digest", "own_text").alias("text")
        members = deduplicate_by_id(self.ledger.read()).select("doc_id", group_key)
        groups = members.groupBy("text").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return skew_safe_join(members, groups, "text").select(
            "doc_id", "keep_id", "group_size", is_kept, "text.digest"
        )

    def _follow(
        self, digests: DataFrame, trigger: Pace, hash_query: StreamingQuery
    ) -> None:
        first_seen = F.min(F.struct("batch_time", "doc_id", "place")).alias("first")
        timestamped = digests.withColumn("batch_time", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(first_seen)
        events = digests.withColumn("is_state", F.lit(False)).union(
            state.select("digest", "first.doc_id", "first.place", F.lit(True))
        )
        settings = ROCKSDB_STATE_CONFIG | (
            _CATCH_UP_CONF if trigger.every_seconds is None else {}
        )
        with session_settings(self._spark, settings):
            query = trigger.start(
                events, self._settle, f"{self._folder}/checkpoint", "update"
            )
        try:
            while not query.awaitTermination(_WATCH_SECONDS):
                if error := hash_query.exception():
                    raise error
        finally:
            query.stop()

    def _settle(self, events: DataFrame, batch_id: int) -> None:
        """Join a micro-batch's documents to its state rows by digest and append them to the ledger."""
        with scratch_folder(self._spark) as scratch:
            # Read the batch back outside the streaming session, where joins cannot split skewed keys.
            events.write.parquet(f"{scratch}/events")
            events = self._spark.read.schema(events.schema).parquet(f"{scratch}/events")
            state = events.where("is_state").selectExpr(
                "digest", "doc_id AS first_id", "place AS first_place"
            )
            new_docs = materialize(
                skew_safe_join(events.where("NOT is_state"), state, "digest")
            )
            collisions = self._false_hits(new_docs.where("place != first_place"))
            entries = new_docs.join(collisions, "place", "left")
            self.ledger.append(
                entries.select("doc_id", "digest", "first_id", "own_text"), batch_id
            )

    def _false_hits(self, matches: DataFrame) -> DataFrame:
        """Return ``(place, own_text)`` for digest matches whose text differs from the first document's."""
        texts = self._texts_at(
            matches.selectExpr("explode(array(place, first_place)) AS place")
        )
        with_text = matches.join(texts.withColumnRenamed("text", "own_text"), "place")
        text_pairs = skew_safe_join(
            with_text, texts.toDF("first_place", "first_text"), "first_place"
        )
        return text_pairs.where(F.col("own_text") != F.col("first_text")).select(
            "place", "own_text"
        )

    def _texts_at(self, locations: DataFrame) -> DataFrame:
        """Read the normalised texts at the given locations, scanning only the files they refer to."""
        locations = materialize(locations.distinct())
        counts_by_file = dict(locations.groupBy("place.file").count().collect())
        docs = self._spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            *map(unquote, counts_by_file)
        )
        # The hash is a much narrower join key than the location, and false positives are harmless.
        join_key = F.xxhash64("place").alias("hash")
        lookup = broadcast_if_small(
            locations.select(join_key), sum(counts_by_file.values())
        )
        matched = (
            docs.select(_row_location(), "text")
            .select("*", join_key)
            .join(lookup, "hash", "left_semi")
        )
        return materialize(matched.select("place", self._text.alias("text")))


def duplicate_groups_in(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    """Return :meth:`DedupStream.groups` for a stored table.

    State is persisted only if a ``state`` folder is given.
    """
    with nullcontext(state) if state else scratch_folder(spark) as folder:
        stream = DedupStream(spark, source, folder)
        stream.run()
        return materialize(stream.groups())


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return :meth:`DedupStream.groups` for any DataFrame of ``(doc_id, text)``.

    The state references rows in files, so input that is not a plain folder scan is written out first.
    """
    if source := _find_source_folder(docs):
        return duplicate_groups_in(docs.sparkSession, source)
    with scratch_folder(docs.sparkSession) as folder:
        docs.select(docs["doc_id"].cast("long"), "text").write.parquet(
            f"{folder}/documents"
        )
        return duplicate_groups_in(docs.sparkSession, f"{folder}/documents")


def _find_source_folder(docs: DataFrame) -> str | None:
    """Return the flat Parquet folder that ``docs`` scans in full (null ids aside), if there is one."""
    spark = docs.sparkSession
    files = set(docs.inputFiles())
    folders = {unquote(posixpath.dirname(file)) for file in files}
    is_parquet = all(file.endswith(".parquet") for file in files)
    if len(folders) != 1 or not is_parquet or dict(docs.dtypes)["doc_id"] != "bigint":
        return None
    (folder,) = folders
    read = partial(spark.read.load, format="parquet", schema=docs.schema)
    # Plans are equal only if their path strings match, so also try the path without its URI scheme.
    path_variants = {folder, re.sub(r"\A\w+://[^/]*", "", folder)}
    folder_uri = qualified_path(spark, folder)
    tables = [
        read(path)
        for path in path_variants
        if qualified_path(spark, path) == folder_uri
    ]
    tables += [table.where(F.col("doc_id").isNotNull()) for table in tables]
    covers_all_files = set(read(folder, recursiveFileLookup=True).inputFiles()) == files
    return folder if covers_all_files and any(map(docs.sameSemantics, tables)) else None


def _row_location() -> Column:
    # Streaming and batch reads report local paths with different numbers of slashes.
    file = F.regexp_replace("_metadata.file_path", r"\Afile:/+", "file:/").alias("file")
    return F.struct(F.col("_metadata.row_index").alias("row"), file).alias("place")
