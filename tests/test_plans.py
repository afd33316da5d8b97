"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, and
key lookups that read one bucket."""

import json
import os

import pytest

from cadence import entrypoints
from cadence.operators import sinks
from cadence.plans import jobs, serving
from tests import fixtures
from tests.compare import data_dir, plan_text

READ_ONLY = [
    "plays_per_user", "top_songs_by_plays", "daily_active_listeners", "level_changes", "session_summary",
    "unmatched_plays", "artist_play_counts", "match_rate_by_rule", "table_preview", "users_dim_current",
    "time_dim_seconds", "catalog_conflicts", "duplicate_log_lines", "quality_unique_key", "lookup_user_session",
    "approx_listeners_per_song", "approx_session_length_quantiles", "approx_top_songs", "extract_rejects",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return plan_text(df)


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_in_plan(spark, name):
    plan = _plan(getattr(entrypoints, name)(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(entrypoints.time_dim_millis(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan
    assert "EqualTo(page,NextSong)" in plan


def test_key_lookup_reads_one_bucket(spark, scratch):
    extract = serving.event_extract(fixtures.csv_rows(spark), keep_position=True)
    ns = "lookup_" + os.path.basename(scratch).replace("-", "_")
    sinks.create_namespace(spark, ns, f"{scratch}/ns")
    sinks.write_keyed(serving.play_information(extract), f"{ns}.play_information", f"{scratch}/pi",
                      ["session_id", "item_in_session"], [], buckets=8)
    key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        hit = sinks.read_keyed(spark, f"{ns}.play_information", session_id=9, item_in_session=0)
        plan = _plan(hit)
    finally:
        spark.conf.set(key, before)
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert [r["song"] for r in hit.collect()] == ["Dusk"]


def test_lake_from_raw_json_trees_equals_lake_from_landed_tables(spark, scratch):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    for r in cat.collect():
        path = f"{scratch}/raw/{r['song_file']}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        record = {k: r[k] for k in cat.columns if k not in ("song_file", "record_no")}
        with open(path, "w", encoding="utf-8") as f:
            f.write(json.dumps(record) + "\n")
    log_path = f"{scratch}/raw/log_data/2018/11/2018-11-04-events-000.json"
    os.makedirs(os.path.dirname(log_path), exist_ok=True)
    with open(log_path, "w", encoding="utf-8") as f:
        for r in log.collect():
            f.write(json.dumps({k: r[k] for k in log.columns if k not in ("log_file", "arrived_at")}) + "\n")
    a_paths = jobs.lake_job(spark, f"{scratch}/raw/song_data", f"{scratch}/raw/log_data", f"{scratch}/a", "json")
    a = jobs.read_lake_songplays(spark, a_paths.songplays)
    b = jobs.read_lake_songplays(spark, jobs.run_lake(spark, cat, log, f"{scratch}/b").songplays)
    key = lambda df: sorted(map(tuple, df.drop("songplay_id").collect()))
    assert key(a) == key(b) and len(key(a)) == 7


def test_a_busy_user_is_spread_over_buckets(spark, scratch):
    ns = "spread_" + os.path.basename(scratch).replace("-", "_")
    sinks.create_namespace(spark, ns, f"{scratch}/ns")
    plays = spark.range(400).selectExpr("15 AS user_id", "int(id) AS session_id", "0 AS item_in_session")
    sinks.write_keyed(plays, f"{ns}.plays", f"{scratch}/plays", ["user_id", "session_id"], ["item_in_session"], buckets=8)
    assert len(spark.table(f"{ns}.plays").inputFiles()) == 8
    assert sinks.read_keyed(spark, f"{ns}.plays", user_id=15, session_id=7).collect() == [(15, 7, 0)]
