"""Tests for zip extraction and the text-log tree. Corrupt and malicious zips are synthetic."""

import re
from collections import defaultdict
from pathlib import Path
from random import Random

from matchvault.plans import text_logs
from matchvault.sources import text_search
from matchvault.sources.zips import extract_zips, read_zip_folder, assemble_files
from matchvault.storage.text_tree import TextLogTree
from tests.brute_force import bucket_folder, latest_good_zips, sha256, unzip
from tests.builders import (
    timestamp_at,
    make_df,
    read_table_rows,
    write_tables,
    make_zip,
)
from tests.comparing import assert_same_rows, read_tree_files, rows_of
from tests.failures import dies_writing


def test_every_download_is_extracted_or_reported(spark, data_dir, out):
    expected_report, expected_contents = [], []
    for log_id, fetched_at, payload in set(read_table_rows(data_dir, "log_zips")):
        files = unzip(payload)
        if files is None:
            expected_report.append((log_id, fetched_at, "", False, None, None, True))
        for name, content in (files or {}).items():
            expected_report.append(
                (log_id, fetched_at, name, True, len(content), sha256(content), None)
            )
            expected_contents.append((log_id, fetched_at, name, content))

    result_df = text_logs.zip_extract(spark, data_dir, out)
    assert_same_rows(
        result_df.withColumn("error", result_df.error != ""), expected_report
    )
    assert_same_rows(text_logs.read_extracted(spark, out), expected_contents)


def test_backfill_saves_latest_valid_zips_and_is_idempotent(spark, data_dir, tmp_path):
    downloads = read_table_rows(data_dir, "log_zips")
    expected_files = [
        (log_id, name, f"{bucket_folder(log_id)}/{name}", content)
        for log_id, (_, members) in latest_good_zips(downloads).items()
        for name, content in members.items()
    ]
    root = tmp_path / "a tree"
    for _ in range(2):
        result_df = text_logs.text_log_backfill(spark, data_dir, out=str(root))
        assert_same_rows(
            result_df,
            [(*file[:3], len(file[3]), sha256(file[3])) for file in expected_files],
        )
    assert read_tree_files(root) == {
        path: content for *_, path, content in expected_files
    }
    assert list(tmp_path.iterdir()) == [root]
    bad_downloads = {
        download[:2] for download in downloads if unzip(download[2]) is None
    }
    assert_same_rows(
        TextLogTree(spark, str(root)).bad_zips().drop("error"), list(bad_downloads)
    )


def test_backfill_respects_log_id_range(spark, tmp_path, out):
    zips = [
        (n, timestamp_at(0), make_zip((f"{n}.log", b"")))
        for n in (998, 999, 1000, 1001)
    ]
    text_logs.text_log_backfill(
        spark, write_tables(tmp_path / "in", log_zips=zips), 999, 1000, out
    )
    assert set(read_tree_files(out)) == {
        "0000000/0000000/999.log",
        "0000000/0001000/1000.log",
    }


def test_missing_text_logs_are_reported_with_cause(spark, data_dir):
    attempts_by_log = defaultdict(
        dict, {row[0]: {} for row in read_table_rows(data_dir, "logs_raw")}
    )
    for log_id, fetched_at, payload in read_table_rows(data_dir, "log_zips"):
        attempts_by_log[log_id][fetched_at] = payload

    def make_expected_row(log_id: int, attempts: dict) -> tuple:
        if not attempts:
            return log_id, 0, None, "never_fetched"
        last_fetched_at = max(attempts)
        return (
            log_id,
            len(attempts),
            last_fetched_at,
            "no_answer" if attempts[last_fetched_at] is None else "bad_zip",
        )

    missing = [
        item
        for item in attempts_by_log.items()
        if all(unzip(p) is None for p in item[1].values())
    ]
    assert_same_rows(
        text_logs.missing_text_logs(spark, data_dir),
        [make_expected_row(*item) for item in missing],
    )


def test_members_with_invalid_paths_are_renamed_without_data_loss(spark, out):
    members = [
        ("a", b"1"),
        ("a/b", b"2"),
        ("n" * 300, b"3"),
        (".", b"4"),
        ("./c//d", b"5"),
    ]
    tree = TextLogTree(spark, out)
    tree.unpack(make_df(spark, [(1, timestamp_at(0), make_zip(*members))], "log_zips"))
    saved_files = read_tree_files(out)
    assert sorted(saved_files.values()) == [content for _, content in members]
    renamed_files = {
        row["member"]: saved_files[row["saved_as"]]
        for row in tree.renamed_files().collect()
    }
    assert renamed_files == dict([members[0], *members[2:4]])


def test_path_collisions_between_matches_are_resolved_without_data_loss(spark, out):
    def unpack_and_verify(*download) -> dict[str, bytes]:
        tree.unpack(make_df(spark, [download], "log_zips"))
        saved_files = read_tree_files(out)
        assert {row.saved_as: row.sha256 for row in tree.files().collect()} == {
            path: sha256(content) for path, content in saved_files.items()
        }
        return {
            path.removeprefix("0000000/0000000/"): text
            for path, text in saved_files.items()
        }

    tree = TextLogTree(spark, out)
    assert unpack_and_verify(
        1, timestamp_at(0), make_zip(("a", b"1"), ("d", b"2"))
    ) == {"a": b"1", "d": b"2"}
    higher_id_download = 2, timestamp_at(0), make_zip(("a", b"3"), ("d/e", b"4"))
    with dies_writing("_downloads"):
        unpack_and_verify(*higher_id_download)
    files_after_collision = unpack_and_verify(*higher_id_download)
    assert (files_after_collision.pop("a"), files_after_collision.pop("d/e")) == (
        b"3",
        b"4",
    )
    assert sorted(files_after_collision.values()) == [b"1", b"2"]
    assert unpack_and_verify(2, timestamp_at(1), make_zip(("b", b"5"))) == {
        "a": b"1",
        "d": b"2",
        "b": b"5",
    }
    assert sorted(read_tree_files(f"{out}/_superseded").values()) == [b"3", b"4"]


def test_tree_is_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    downloads = read_table_rows(odd_dir, "gap_zips")
    batch_splits = {
        "at once": [downloads],
        "by halves": [downloads[::2], downloads[1::2]],
    }
    for name, batches in batch_splits.items():
        tree = TextLogTree(spark, str(tmp_path / name))
        for batch in batches:
            tree.unpack(make_df(spark, batch, "log_zips"))
    saved_files = read_tree_files(tmp_path / "by halves")
    latest_zips = latest_good_zips(downloads)
    assert saved_files == read_tree_files(tmp_path / "at once")
    actual = [
        (row.log_id, row.member, saved_files.pop(row.saved_as))
        for row in tree.files().collect()
    ]
    assert_same_rows(
        actual, [(n, *file) for n in latest_zips for file in latest_zips[n][1].items()]
    )
    assert not saved_files


def search_by_brute_force(data_dir: str) -> list[tuple]:
    rows = []
    searches = read_table_rows(data_dir, "name_searches")
    for log_id, (_, files) in latest_good_zips(
        read_table_rows(data_dir, "log_zips")
    ).items():
        for name, content in files.items():
            lines = re.split("\r?\n", content.decode(errors="surrogateescape").lower())
            for search_id, term in searches:
                if hits := [
                    n
                    for n, line in enumerate(lines, 1)
                    if term and term.lower() in line
                ]:
                    rows.append((search_id, log_id, name, len(hits), hits[0]))
    return rows


def test_search_matches_brute_force(spark, sample_dir):
    result_df = text_logs.text_log_search(spark, sample_dir)
    assert_same_rows(result_df, search_by_brute_force(sample_dir))


def test_search_with_short_anchors_handles_edge_case_lines_and_path_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_search, "ANCHOR_BYTES", 16)
    text = "\nÜber%\r\na\rb\n".encode() + b"x\xffy \xc3\xbcber\nlast\r"
    terms = [
        "üBER",
        "üBER",
        "Über",
        "%",
        "%\r",
        "a\rb",
        "x�y",
        "xy",
        "b\nx",
        "t\r",
        "",
        None,
    ]
    zips = [
        (n, timestamp_at(0), make_zip(("_same", text * n), ("empty", b"")))
        for n in (1, 2)
    ]
    folder = write_tables(
        tmp_path / "in", log_zips=zips, name_searches=list(enumerate(terms))
    )
    assert_same_rows(
        text_logs.text_log_search(spark, folder), search_by_brute_force(folder)
    )


def test_search_is_independent_of_block_and_anchor_sizes(
    spark, tmp_path, out, monkeypatch
):
    # Synthetic text with invalid UTF-8 and context-sensitive characters (e.g. final sigma, CRLF).
    rng = Random(0)
    tokens = [*"aaAbBΣΣσςİ.' \r🦆", "\r\n"]
    byte_tokens = [*map(str.encode, tokens), b"\xff", b"\xce"]
    contents = [b"".join(rng.choices(byte_tokens, k=size)) for size in (1, 9, 700, 700)]
    contents.append(contents[-1].replace(b"\n", b""))
    zips = [
        (n, timestamp_at(0), make_zip((f"{n}.log", content)))
        for n, content in enumerate(contents)
    ]
    terms = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(300)]
    terms += [max(contents[-1].decode(errors="replace").split("�"), key=len)]
    folder = write_tables(
        tmp_path / "in", log_zips=zips, name_searches=list(enumerate(terms))
    )
    text_logs.text_log_backfill(spark, folder, out=out)
    searches_df = make_df(spark, list(enumerate(terms)), "name_searches")
    expected = search_by_brute_force(folder)
    for block_bytes, anchor_bytes in [(1, 2**20), (3, 0), (50, 2500), (2**20, 0)]:
        monkeypatch.setattr(text_search, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(text_search, "ANCHOR_BYTES", anchor_bytes)
        assert_same_rows(text_logs.search_text_logs(spark, out, searches_df), expected)
    assert rows_of(text_logs.search_text_logs(spark, out, searches_df.limit(0))) == []


def test_chunked_file_has_one_metadata_row_and_round_trips(spark):
    content = bytes(range(250))
    zips_df = make_df(
        spark, [(1, timestamp_at(0), make_zip(("big", content)))], "log_zips"
    )
    extracted_df = extract_zips(zips_df, piece_bytes=100)
    expected_layout = [
        ("files", None, 250),
        *[("pieces", chunk_index, None) for chunk_index in range(3)],
    ]
    assert (
        rows_of(extracted_df.select("part", "piece", "size_bytes")) == expected_layout
    )
    assert rows_of(assemble_files(extracted_df)) == [
        (1, timestamp_at(0), "big", content)
    ]


def test_zips_are_read_from_a_folder(spark, tmp_path: Path):
    (tmp_path / "deep").mkdir()
    for name in ("log_7.log.zip", "deep/log_8.log.zip", "log_x.log.zip", "notes.txt"):
        (tmp_path / name).write_bytes(name.encode())
    zips_df = read_zip_folder(spark, str(tmp_path)).select("log_id", "payload")
    assert rows_of(zips_df) == [(7, b"log_7.log.zip"), (8, b"deep/log_8.log.zip")]
