"""End-to-end tests for the CLI commands that index and query a warehouse."""

from matchvault import cli
from matchvault.operators.name_index import SEARCHES_SCHEMA
from tests.builders import (
    account,
    timestamp_at,
    make_df,
    old_key,
    write_tables,
    make_zip,
)
from tests.changing import make_single_medic_match
from tests.comparing import read_tree_files, rows_of


def test_lookup_commands_return_current_data_after_revision(
    spark, tmp_path, out, capsys
):
    def run_command(command: str, *args: str) -> str:
        cli.main([command, "--warehouse", out, *args], spark)
        return capsys.readouterr().out

    def run_query(*args: str) -> list[tuple]:
        result_path = str(tmp_path / f"answer-{len(list(tmp_path.iterdir()))}")
        run_command(*args, "--save", result_path)
        return rows_of(spark.read.parquet(result_path))

    ann, bo = account(1), account(2)
    input_dir = write_tables(
        tmp_path / "in",
        logs_raw=[
            (1, make_single_medic_match(old_key(1), 3, "ann"), timestamp_at(0)),
            (2, make_single_medic_match(bo, 4, "bo"), timestamp_at(0)),
        ],
        log_revisions=[
            (
                1,
                2,
                timestamp_at(0),
                make_single_medic_match(bo, 9, "bonny", title="final"),
            )
        ],
        player_lookups=[(1, [ann]), (2, [bo])],
    )
    requests_path = f"{input_dir}/player_lookups.parquet"
    searches_path = f"{input_dir}/searches.parquet"
    make_df(
        spark, [(1, "regex", "^bo"), (2, "regex", "(")], SEARCHES_SCHEMA
    ).write.parquet(searches_path)
    run_command("load", f"{input_dir}/logs_raw.parquet")
    run_command("index", "players", "names", "variants")
    assert "refresh 0" in run_command("refresh")
    run_command("revise", f"{input_dir}/log_revisions.parquet")
    assert "refresh 1" in run_command("refresh")

    assert ("user_names", bo, "", "name", "updated", "bo", "bonny") in run_query(
        "changes", "0"
    )
    assert run_query("matches", requests_path) == [(1, 1), (2, 2)]
    assert run_query("matches", requests_path, "--medics") == [(2, 2)]
    assert run_query("entries", requests_path, '{"drops": 9}') == [(bo, 2)]
    assert run_query("history", requests_path, "drops") == [
        (ann, 1, old_key(1), 3),
        (bo, 2, bo, 9),
    ]
    assert run_query("totals", "player_names", "--key", bo) == [(bo, "bonny", 1, 600)]
    assert run_query("totals", "medic_stats", "--range", "drops", "5", "null")[0][
        :2
    ] == (bo, 1)
    assert run_query("top", "medic_stats", "drops", "--offset", "1")[0][:2] == (2, ann)
    assert run_query("names", searches_path) == [(1, "regex", bo, "bonny", 1, None)]
    assert run_query("paths", "$.title") == [
        (2, "$.title", "$.title", "string", "final", None, None)
    ]
    assert run_query("overflows") == []
    assert "version 1" in run_command("follow", str(tmp_path / "follower"))


def test_unpack_reports_invalid_zip_files(spark, tmp_path, out, capsys):
    (zip_dir := tmp_path / "zips").mkdir()
    (zip_dir / "log_1.log.zip").write_bytes(make_zip(("1.log", b"text")))
    (zip_dir / "log_2.log.zip").write_bytes(b"<html>")
    cli.main(["unpack", "--text-logs", out, str(zip_dir)], spark)
    stdout = capsys.readouterr().out
    assert "log_2.log.zip" in stdout and "log_1.log.zip" not in stdout
    assert read_tree_files(out) == {"0000000/0000000/1.log": b"text"}
