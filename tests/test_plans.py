"""Tests for the query plan properties that determine performance at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.operators import id_sets, joins
from matchvault.operators.id_sets import IdSet
from matchvault.plans import facts, ingest, lookups, network, reports, totals
from matchvault.session import get_shared_folder
from matchvault.sources.tables import read_archive
from matchvault.storage.archive import Archive
from tests.builders import timestamp_at, make_df
from tests.comparing import rows_of

SINGLE_SCAN_JOBS = [
    facts.player_entries,
    facts.medic_facts,
    facts.name_facts,
    facts.class_entries,
    facts.round_events,
    facts.stopwatch_winner,
    facts.team_results,
    facts.match_facts,
    lookups.matches_on_map,
]
BROADCAST_JOBS = [
    network.player_centrality,
    network.medic_strength_ratings,
    lookups.matches_with_players,
    lookups.name_search,
    lookups.name_similarity,
    ingest.raw_append,
    ingest.archive_revision_merge,
    totals.medic_totals_revised,
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_json_parses(df: DataFrame) -> int:
    return len(re.findall("columnNameOfCorruptRecord", get_executed_plan(df)))


@pytest.fixture
def no_broadcasts(spark):
    """A session with automatic broadcast joins disabled and a low skew join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS, ids=lambda job: job.__name__)
def test_fact_jobs_parse_json_once_without_shuffles_or_python_udfs(
    spark, sample_dir, job
):
    df = job(spark, sample_dir)
    assert not re.search("Exchange|Python", get_executed_plan(df))
    assert count_json_parses(df.dropna()) == 1


def test_parses_only_required_fields(spark, sample_dir):
    plan = get_executed_plan(reports.medic_totals_capped(spark, sample_dir))
    assert not re.search("class_stats|rounds|names|stored_at", plan)


def test_sparse_id_lookup_prunes_buckets(spark, out, monkeypatch):
    ids = [-1_000_000, -1, 999_999, 1_000_000, 2_000_000, 3_999_999, 4_000_000]
    archive = Archive(
        spark,
        out,
        make_df(spark, [(n, "{}", timestamp_at(0)) for n in ids], "logs_raw"),
    )
    archive.load_base()
    requested_df = make_df(spark, [(-1,), (1_000_000,), (3_999_999,)], "log_id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(id_sets, "MAX_SPANS", 2)
        assert rows_of(archive.ids(IdSet.of(requested_df))) == rows_of(requested_df)

    # Corrupt the buckets that should be pruned, so reading any of them fails the test.
    for pruned_bucket in (-1_000_000, 2_000_000, 4_000_000):
        (file,) = Path(out).glob(f"matches/*/bucket_1m={pruned_bucket}/*.parquet")
        file.write_bytes(b"ruined")
    assert rows_of(archive.ids(IdSet.of(requested_df))) == rows_of(requested_df)
    assert archive.read_range(-999_999, 1_999_999).count() == 3


def test_large_sparse_revision_batch_touches_only_affected_buckets(spark, out):
    ids = range(0, 60_000_000, 50_000)
    base_df = make_df(spark, [(n, "{}", timestamp_at(0)) for n in ids], "logs_raw")
    Archive(spark, out, base_df, bucket_width=3_000_000).load_base()
    unaffected_buckets = (3_000_000, 30_000_000, 45_000_000)
    # Corrupt the unaffected buckets, so reading any of them fails the test.
    for file in (
        f
        for n in unaffected_buckets
        for f in Path(out).glob(f"matches/*/*={n}/*.parquet")
    ):
        file.write_bytes(b"ruined")
    revised_ids = [n for n in ids if n - n % 3_000_000 not in unaffected_buckets]
    assert len(revised_ids) > 1000

    archive = Archive(spark, out)
    revisions = make_df(
        spark, [(1, n, timestamp_at(0), "[]") for n in revised_ids], "log_revisions"
    )
    archive.revise(revisions)
    archive.compact()
    assert archive.read(IdSet.of(revisions)).where("body = '[]'").count() == len(
        revised_ids
    )
    assert archive.last_id() == ids[-1]
    original_files = [
        file for file in archive.read().inputFiles() if "write=0000000000" in file
    ]
    assert len(original_files) == len(unaffected_buckets)


def test_broadcasts_only_small_batches(no_broadcasts, sample_dir, monkeypatch):
    raw_df = read_archive(no_broadcasts, sample_dir)
    batch_df = no_broadcasts.range(10).toDF("log_id")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        IdSet.of(batch_df).pick(raw_df)
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 9)
    assert "Broadcast" not in get_executed_plan(IdSet.of(batch_df).pick(raw_df))


def test_skew_join_splits_hot_key_between_two_aggregations(no_broadcasts):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = no_broadcasts.range(0, 100_000, numPartitions=8).select(
        key, F.rand(0).alias("payload")
    )
    joined_df = joins.skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    result_df = joined_df.distinct().agg(F.sum("count"))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
