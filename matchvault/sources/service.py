"""Clients for the match service, which lists recent matches and serves a document and zip for each.

``base_url`` is an ``http(s)://`` URL, or the URI of a folder that mirrors the service's paths and
stores the listing in ``listing.json``.
"""

import logging
import math
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchvault.operators.id_sets import IdSet, between_ids
from matchvault.operators.joins import skew_safe_join
from matchvault.session import materialize
from matchvault.sources.tables import SCHEMAS, read_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The service's request paths.
LISTING_PATH = "api/v1/log?limit=100"
DOCUMENT_PATH = "api/v1/log/%d"
ZIP_PATH = "logs/log_%d.log.zip"
MIRROR_LISTING_PATH = "listing.json"

_RESPONSE_SCHEMA = (
    "log_id bigint, fetched_at timestamp_ntz, http_status int, payload binary"
)
_RESPONSES_PER_BATCH = 64
_TIMEOUT_SECONDS = 60
# Limit a catch-up batch to this multiple of the number of polls completed so far.
_CATCH_UP_GROWTH = 4
# Also limit it to this fraction of the backlog, so that results arrive incrementally.
_CATCH_UP_SHARE = 0.25
# Hard limit, because a single task holds all of a trigger's poll numbers before repartitioning.
_MAX_CATCH_UP_POLLS = 1_000_000

# A row of ``log_listings``.
Poll = tuple[int, datetime, str | None]


@dataclass(frozen=True)
class Poller:
    """The polling schedule and poll function of a stream. Polls are numbered from 0.

    ``due`` returns the number of polls for a trigger, given the number already completed. ``poll``
    runs on the executors and performs the poll with a given number. The first ``backlog`` polls,
    such as recorded ones, are overdue from the start and may run without waiting for ``due``.
    """

    due: Callable[[int], int]
    poll: Callable[[int], Poll]
    backlog: int = 0

    def batch_size(self, completed: int) -> int:
        """Return the number of polls for the next trigger: those due, or more while catching up.

        Each micro-batch has seconds of fixed overhead, so batches grow until the backlog is
        cleared. A backlog ten times as large takes only one or two more micro-batches.
        """
        batch_cap = math.ceil(_CATCH_UP_SHARE * self.backlog)
        overdue = min(
            self.backlog - completed,
            _CATCH_UP_GROWTH * completed,
            batch_cap,
            _MAX_CATCH_UP_POLLS,
        )
        return max(self.due(completed), overdue)


@dataclass(frozen=True)
class RecordedService:
    """Replays service responses recorded in the input tables."""

    spark: SparkSession
    data_dir: str
    response_table: str = "log_responses"
    zip_table: str = "log_zips"

    def steps(self, first: int, last: int) -> Iterable[tuple[int, int]]:
        """Return the inclusive id range as one chunk, since recorded responses need no splitting."""
        return [(first, last)]

    def listings(self) -> DataFrame:
        """Return all recorded polls."""
        return self._read("log_listings")

    def responses(self, first: int, last: int) -> DataFrame:
        """Return all recorded document responses in an inclusive id range."""
        return between_ids(self._read(self.response_table), first, last)

    def missing_responses(
        self, first: int, last: int, archived_ids: DataFrame
    ) -> DataFrame:
        """Return the recorded responses in an inclusive id range, excluding ``archived_ids``."""
        responses = self.responses(first, last)
        return skew_safe_join(
            responses, IdSet.of(responses).pick(archived_ids), "log_id", "left_anti"
        )

    def zips(self, first: int, last: int) -> DataFrame:
        """Return all recorded zip downloads in an inclusive id range."""
        return between_ids(self._read(self.zip_table), first, last)

    def zips_for(self, ids: IdSet) -> DataFrame:
        """Return all recorded zip downloads for a set of ids."""
        return ids.pick(self._read(self.zip_table))

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)


@dataclass(frozen=True)
class LiveService:
    """Sends requests to the live service from ``tasks`` parallel tasks.

    Both rate limits apply across all tasks combined; ``None`` disables a limit. Responses are
    materialized so that downstream steps never repeat a request. A request whose connection fails
    ``attempts`` times gets a null response and does not block the others.
    """

    spark: SparkSession
    base_url: str
    documents_per_second: float | None = 2
    zips_per_second: float | None = 5
    tasks: int = 4
    seconds_per_step: float = 1800
    attempts: int = 3

    def steps(self, first: int, last: int) -> Iterable[tuple[int, int]]:
        """Split an inclusive id range into chunks that take about ``seconds_per_step`` to fetch.

        A large range takes weeks at the rate limit, so jobs store each chunk before the next.
        """
        if not self.documents_per_second or last <= first:
            return [(first, last)]
        size = math.ceil(self.documents_per_second * self.seconds_per_step)
        return (
            (start, min(start + size - 1, last))
            for start in range(first, last + 1, size)
        )

    def listings(self) -> DataFrame:
        """Poll the listing immediately and return the result as a single row."""
        return self.spark.createDataFrame(
            [poll_listing(self.base_url, 0)], SCHEMAS["log_listings"]
        )

    def listing_stream(self, poller: Poller | None = None) -> DataFrame:
        """Stream listings using ``poller``, or by default one poll per trigger on the system clock.

        The source emits only a range of poll numbers, and tasks fetch the listings in parallel.
        Every action on a micro-batch repeats its polls.
        """
        base_url = self.base_url
        poller = poller or Poller(
            lambda completed: 1, lambda number: poll_listing(base_url, number + 1)
        )
        poll = poller.poll
        schema = StructType.fromDDL(SCHEMAS["log_listings"])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                    numbers = batch["number"][
                        start : start + _RESPONSES_PER_BATCH
                    ].to_pylist()
                    polls = [
                        dict(zip(arrow_schema.names, poll(number)))
                        for number in numbers
                    ]
                    yield pa.RecordBatch.from_pylist(polls, arrow_schema)

        source = _poll_range_source(poller.batch_size)
        self.spark.dataSource.register(source)
        ranges = self.spark.readStream.format(source.name()).load()
        poll_numbers = ranges.select(
            F.explode(F.sequence("first", "last")).alias("number")
        )
        return poll_numbers.repartition(self.tasks).mapInArrow(fetch_partition, schema)

    def responses(self, first: int, last: int) -> DataFrame:
        """Fetch one response per id in an inclusive range, regardless of HTTP status."""
        return self.responses_of(self._range(first, last))

    def zips(self, first: int, last: int) -> DataFrame:
        """Download one zip per id in an inclusive range."""
        return self.zips_of(self._range(first, last))

    def missing_responses(
        self, first: int, last: int, archived_ids: DataFrame
    ) -> DataFrame:
        """Fetch one response per id in an inclusive range, excluding ``archived_ids``."""
        return self.responses_of(
            self._range(first, last).join(archived_ids, "log_id", "left_anti")
        )

    def zips_for(self, ids: IdSet) -> DataFrame:
        """Download one zip per id in a set."""
        return self.zips_of(ids.ids.distinct())

    def responses_of(self, log_ids: DataFrame) -> DataFrame:
        """Fetch one response per row of a DataFrame with a ``log_id`` column."""
        responses = self._fetch(log_ids, DOCUMENT_PATH, self.documents_per_second)
        body = F.make_valid_utf8(F.col("payload").cast("string"))
        return responses.select(
            "log_id", "fetched_at", "http_status", body.alias("body")
        )

    def zips_of(self, log_ids: DataFrame) -> DataFrame:
        """Download one zip per row of a DataFrame with a ``log_id`` column."""
        return self._fetch(log_ids, ZIP_PATH, self.zips_per_second).drop("http_status")

    def _range(self, first: int, last: int) -> DataFrame:
        return self.spark.range(first, max(first, last + 1)).toDF("log_id")

    def _fetch(
        self, log_ids: DataFrame, path: str, requests_per_second: float | None
    ) -> DataFrame:
        base_url = self.base_url
        max_attempts = self.attempts
        min_interval = self.tasks / requests_per_second if requests_per_second else 0
        schema = StructType.fromDDL(_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = RateLimitedClient(base_url, min_interval, max_attempts)

            def fetch_response(log_id: int) -> dict:
                status, payload = client.get(path % log_id)
                return dict(
                    log_id=log_id,
                    fetched_at=_utc_now(),
                    http_status=status,
                    payload=payload,
                )

            for batch in batches:
                for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                    ids = batch["log_id"][
                        start : start + _RESPONSES_PER_BATCH
                    ].to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(map(fetch_response, ids)), arrow_schema
                    )

        partitioned_ids = log_ids.select("log_id").repartition(self.tasks, "log_id")
        return materialize(partitioned_ids.mapInArrow(fetch_partition, schema))


Service = RecordedService | LiveService


class RateLimitedClient:
    """Sends requests sequentially, at least ``min_interval`` seconds apart."""

    def __init__(self, base_url: str, min_interval: float = 0, max_attempts: int = 3):
        self.is_mirror = not base_url.startswith(("http://", "https://"))
        self._base = base_url.rstrip("/")
        if self.is_mirror:
            self._store, self._base = FileSystem.from_uri(self._base)
        self._pause = min_interval
        self._attempts = max_attempts
        self._last_request = time.monotonic()

    def get(self, path: str) -> tuple[int | None, bytes | None]:
        """Return the HTTP status and content of a path, or ``(None, None)`` if all attempts fail."""
        for attempt in range(1, self._attempts + 1):
            try:
                return self._try(path)
            except (OSError, HTTPException) as error:
                logging.getLogger(__name__).warning(
                    "attempt %d at %s: %s", attempt, path, error
                )
        return None, None

    def _try(self, path: str) -> tuple[int | None, bytes | None]:
        wait_seconds = self._last_request + self._pause - time.monotonic()
        if wait_seconds > 0:
            time.sleep(wait_seconds)
        self._last_request = time.monotonic()
        location = f"{self._base}/{path}"
        return self._read_file(location) if self.is_mirror else self._request(location)

    def _read_file(self, path: str) -> tuple[int | None, bytes | None]:
        try:
            with self._store.open_input_stream(path, compression=None) as file:
                return 200, file.read()
        except FileNotFoundError:
            return None, None

    @staticmethod
    def _request(url: str) -> tuple[int, bytes]:
        try:
            response = urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            # The service returns a JSON error body for a missing match, which should be archived.
            response = http_error
        with response:
            return response.status, response.read()


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def poll_listing(
    base_url: str, poll_id: int, clock: Callable[[], datetime] = _utc_now
) -> Poll:
    """Fetch the listing. A connection failure produces a null body, making the poll invalid."""
    client = RateLimitedClient(base_url)
    _, content = client.get(MIRROR_LISTING_PATH if client.is_mirror else LISTING_PATH)
    return (
        poll_id,
        clock(),
        None if content is None else content.decode(errors="replace"),
    )


class _PollRangeReader(SimpleDataSourceStreamReader):
    """Emits one row per batch with its first and last poll number. The offset is the poll count."""

    def __init__(self, get_batch_size: Callable[[int], int]):
        self._due = get_batch_size

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple[int, int]], dict]:
        end = {"polls": start["polls"] + self._due(start["polls"])}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple[int, int]]:
        first, last = start["polls"], end["polls"] - 1
        return iter([(first, last)] if first <= last else [])


def _poll_range_source(get_batch_size: Callable[[int], int]) -> type[DataSource]:
    source_name = f"poll_ranges_{uuid.uuid4().hex}"

    class PollRanges(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "first bigint, last bigint"

        def simpleStreamReader(
            self, schema: StructType
        ) -> SimpleDataSourceStreamReader:
            return _PollRangeReader(get_batch_size)

    return PollRanges
