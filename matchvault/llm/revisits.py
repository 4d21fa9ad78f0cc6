"""Deduplicate WARC archives by storing each payload once and referencing it from revisit records.

Only headers are shuffled to find duplicates. As in the WARC standard, payloads are considered
identical if their SHA-1 digests match.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.llm.tables import deduplicate_by_id, exclude_ids
from matchvault.llm.warc import sha1_to_base32, write_records
from matchvault.operators.id_sets import LOWEST_ID
from matchvault.operators.joins import skew_safe_join
from matchvault.session import materialize

# Standard WARC profile URI for a revisit with an identical payload.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header that links a record to its source row.
PAGE_ID = "Page-ID"

_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"
)


def write_deduplicated(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record with newly generated headers for each ``(page_id, url, payload)`` row.

    Among identical payloads of at least ``min_bytes``, the smallest ``page_id`` is written as a
    response and the rest as revisits that reference it. Smaller payloads are always responses.
    Null payloads are treated as empty, and payloads are never truncated. A null or empty URL
    becomes ``urn:page:<page_id>``, and spaces and control characters in URLs are percent-encoded.
    Rows with a null id are dropped, ids are deduplicated, and extra columns are ignored. Empty
    input produces an archive with no files.

    To deduplicate an existing archive, pass its records through :func:`resolve_revisits` first.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")
    captures = deduplicate_by_id(
        pages.select("page_id", "url", payload), "page_id"
    ).withColumns(
        {"url": _target_uri(), "sha1": F.sha1("payload"), "size": F.length("payload")}
    )
    headers = materialize(captures.drop("payload").where(F.col("size") >= min_bytes))
    originals = (
        headers.groupBy("sha1")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates = skew_safe_join(headers, originals, "sha1").where(
        "page_id != original.page_id"
    )
    duplicates = materialize(duplicates.hint("rebalance"))

    warc_date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    namespace = uuid.uuid4().hex
    common_headers = {
        "WARC-Record-ID": _record_id(namespace, F.col("page_id")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_to_base32(F.col("sha1"))),
        PAGE_ID: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    revisit_headers = {
        "WARC-Profile": F.lit(IDENTICAL_PAYLOAD),
        "WARC-Refers-To": _record_id(namespace, F.col("original.page_id")),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": warc_date,
    }
    http_header = F.format_string(
        _HTTP_HEADER_TEMPLATE, F.lit(content_type), "size"
    ).cast("binary")
    responses = exclude_ids(captures, duplicates, "page_id").select(
        _build_headers("response", common_headers),
        F.concat(http_header, "payload").alias("block"),
    )
    revisits = duplicates.select(
        _build_headers("revisit", common_headers | revisit_headers),
        http_header.alias("block"),
    )
    write_records(responses.unionByName(revisits), output_dir)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisit records from :func:`warc.read_records` to their responses on payload digest.

    Returns one row per response or revisit with ``page_id``, ``url``, ``record_type``, and the full
    payload's ``payload_bytes``, ``payload_digest`` and ``payload``. ``refers_to`` is the response's
    ``page_id`` for a revisit, and null otherwise. A revisit with no matching response keeps its
    digest and has nulls in the joined columns.

    Records written by other tools have no page id, so each is assigned a unique negative one. The
    ``WARC-Record-ID`` is preserved as ``record_id``.
    """
    get_header = F.col("headers").getItem
    record_type = F.col("record_type")
    declared_digest = F.substring_index(get_header("warc-payload-digest"), ":", -1)
    is_revisit = get_header("warc-type") == "revisit"
    surrogate_id = F.monotonically_increasing_id() + LOWEST_ID
    captures = materialize(
        records.select(
            F.coalesce(
                get_header(PAGE_ID.lower()).try_cast("long"), surrogate_id
            ).alias("page_id"),
            get_header("warc-record-id").alias("record_id"),
            get_header("warc-target-uri").alias("url"),
            get_header("warc-type").alias("record_type"),
            F.when(is_revisit, declared_digest)
            .otherwise(F.col("payload_digest"))
            .alias("payload_digest"),
            "payload_bytes",
            "payload",
        )
    )
    responses = captures.where(record_type == "response")
    response_struct = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload"
    )
    originals = responses.groupBy("payload_digest").agg(
        F.min(response_struct).alias("original")
    )
    revisits = captures.where(record_type == "revisit").drop("payload_bytes", "payload")
    # Force a sort-merge join: the planner sizes records by their file list and would broadcast them.
    originals = originals.select("payload_digest", "original.*").hint("merge")
    resolved = skew_safe_join(revisits, originals, "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_headers(record_type: str, fields: dict[str, Column]) -> Column:
    headers = {"WARC-Type": F.lit(record_type)} | fields
    return F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
        "headers"
    )


def _record_id(namespace: str, page_id: Column) -> Column:
    """Build a name-based UUID, so ids are stable on retry and revisits can derive a response's id."""
    hex_digest = F.md5(F.concat(F.lit(namespace), page_id.cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri() -> Column:
    url = F.nullif(F.col("url"), F.lit(""))
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape(character: Column) -> Column:
        encoded = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(unsafe_pattern), encoded).otherwise(character)

    escaped = F.array_join(F.transform(F.split(url, ""), escape), "")
    return (
        F.when(
            url.isNull(), F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
        )
        .when(url.rlike(unsafe_pattern), escaped)
        .otherwise(url)
    )
