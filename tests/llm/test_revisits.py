import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest

from matchvault.llm import queries
from matchvault.llm.revisits import (
    IDENTICAL_PAYLOAD,
    resolve_revisits,
    write_deduplicated,
)
from matchvault.llm.warc import parse_records, read_records
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_rows, table, make_dirty_df

PAGE_SCHEMA = "page_id long, url string, payload string"
# Synthetic test data: a payload that resembles a WARC record and a URL that attempts header injection.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
URLS = [None, "", "http://a.example/ü b\r\nWARC-Type: x", "http://b.example/"]
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    WARC_LIKE_PAYLOAD,
    "once",
    *["<p>hot</p>"] * 50,
    WARC_LIKE_PAYLOAD,
    *EDGE_CASE_TEXTS,
]
ROWS = [(n, URLS[n % 4], payload) for n, payload in enumerate(PAYLOADS)]
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "payload",
]


def brute_force(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, text in sorted(rows):
        payload = (text or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_ref, payload))
    return records


def test_round_trip_with_standard_records(spark, out):
    write_deduplicated(make_dirty_df(table(spark, ROWS, PAGE_SCHEMA), "page_id"), out)
    result = resolve_revisits(read_records(spark, out)).select(RECORD_COLUMNS)
    assert_same_rows(result, brute_force(ROWS))

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("*.warc.gz")
    )
    assert content.count(b"<p>hot</p>") == 1
    parsed = parse_records(io.BytesIO(content))
    records = {headers["warc-record-id"]: headers for headers, _ in parsed}
    assert len(records) == len(ROWS)
    for headers in records.values():
        if headers["warc-type"] == "revisit":
            original = records[headers["warc-refers-to"]]
            assert original["warc-type"] == "response"
            assert headers["warc-profile"] == IDENTICAL_PAYLOAD
            assert headers["warc-payload-digest"] == original["warc-payload-digest"]
            assert headers["warc-refers-to-target-uri"] == original["warc-target-uri"]
    urls = {
        headers["page-id"]: headers["warc-target-uri"] for headers in records.values()
    }
    escaped_url = "http://a.example/ü%20b%0D%0AWARC-Type:%20x"
    assert [urls[page_id] for page_id in "0123"] == [
        "urn:page:0",
        "urn:page:1",
        escaped_url,
        URLS[3],
    ]


def test_deduplicates_existing_archive_with_min_bytes(spark, out):
    write_deduplicated(table(spark, ROWS, PAGE_SCHEMA), out, min_bytes=2**30)
    write_deduplicated(resolve_revisits(read_records(spark, out)), out, min_bytes=10)
    result = resolve_revisits(read_records(spark, out)).select(RECORD_COLUMNS)
    assert_same_rows(result, brute_force(ROWS, min_bytes=10))


def test_orphaned_revisit_stays_unresolved(spark, out):
    write_deduplicated(table(spark, [(1, None, "a"), (2, None, "a")], PAGE_SCHEMA), out)
    (row,) = resolve_revisits(
        read_records(spark, out).where("headers['page-id'] = '2'")
    ).collect()
    assert (row.record_type, row.refers_to, row.payload) == ("revisit", None, None)


def test_discovers_third_party_files_without_manifest(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a crawl.warc.gz").write_bytes(gzip.compress(record) * 2)
    assert [row.payload for row in read_records(spark, str(tmp_path)).collect()] == [
        b"hi"
    ] * 2


def test_preserves_all_captures_in_nested_third_party_archive(spark, tmp_path, out):
    captures = [(f"http://a.example/{n % 7}", b"page %d" % (n % 3)) for n in range(8)]
    for n, (url, payload) in enumerate(captures):
        headers = f"WARC-Type: response\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(payload)}"
        folder = tmp_path / "a crawl" / ("", "2024/ü 1")[n % 2]
        folder.mkdir(parents=True, exist_ok=True)
        with (folder / "part.warc.gz").open("ab") as file:
            record = f"WARC/1.0\r\n{headers}\r\n\r\n{payload.decode()}\r\n\r\n"
            file.write(gzip.compress(record.encode()))
    write_deduplicated(
        resolve_revisits(read_records(spark, str(tmp_path / "a crawl"))), out
    )
    rows = resolve_revisits(read_records(spark, out)).collect()
    assert sorted((row.url, row.payload) for row in rows) == sorted(captures)
    assert [row.record_type for row in rows].count("response") == 3


def test_empty_input(spark, out):
    write_deduplicated(table(spark, [], PAGE_SCHEMA), out)
    assert resolve_revisits(read_records(spark, out)).collect() == []


@pytest.mark.parametrize(
    "damaged", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_malformed_record_raises(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged)))


def test_job_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "pages")]
    expected = [row[:-1] for row in brute_force(rows)]
    assert_same_rows(queries.deduplicated_web_archive(spark, sample_dir), expected)
