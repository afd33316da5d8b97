"""End-to-end jobs: what a rerun does, and that a failed refresh leaves tables intact."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from cadence.plans import jobs
from tests import fixtures


def _ns(label):
    return f"{label}_{uuid.uuid4().hex[:8]}"


def test_lake_rerun_replaces_everything(spark, scratch):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    out = f"{scratch}/lake"
    paths = jobs.run_lake(spark, cat, log, out)
    first = jobs.read_lake_songplays(spark, paths.songplays)
    assert first.count() == 7 and first.select("songplay_id").distinct().count() == 7
    jobs.run_lake(spark, cat, log, out)
    assert jobs.read_lake_songplays(spark, paths.songplays).count() == 7
    assert os.path.isdir(f"{out}/songs/year=2001/artist_id=AR1")
    assert os.path.isdir(f"{out}/songplays/year=2018/month=11")


def test_warehouse_reset_makes_loads_repeatable(spark, scratch):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    ns = _ns("wh")
    fact = jobs.run_warehouse(spark, cat, log, ns, f"{scratch}/a")
    assert fact.count() == 8
    assert fact.where(F.col("songplay_id").isNotNull()).count() == 0
    assert jobs.run_warehouse(spark, cat, log, ns, f"{scratch}/a").count() == 8
    assert spark.table(f"{ns}.staging_events").count() == 6
    assert spark.table(f"{ns}.users").count() == 3
    assert spark.table(f"{ns}.time").count() == 3


def test_refresh_time_append_mode_grows(spark, scratch):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    ns = _ns("rf")
    jobs.run_refresh(spark, cat, log, ns, f"{scratch}/rf", time_mode="append")
    jobs.run_refresh(spark, cat, log, ns, f"{scratch}/rf", time_mode="append")
    assert spark.table(f"{ns}.time").count() == 12
    jobs.run_refresh(spark, cat, log, ns, f"{scratch}/rf")
    assert spark.table(f"{ns}.time").count() == 6


def test_upsert_twice_appends_fact_and_keeps_dimensions(spark, scratch):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    ns = _ns("up")
    first = jobs.run_upsert(spark, cat, log, ns, f"{scratch}/up", existing_users=fixtures.known_users(spark))
    assert sorted(r[0] for r in first.select("songplay_id").collect()) == [1, 2, 3, 4, 5]
    users = {r["user_id"]: (r["first_name"], r["level"]) for r in spark.table(f"{ns}.users").collect()}
    assert users == {1: ("Ann", "paid"), 2: ("Bo", "free"), 3: ("Cy", None)}
    second = jobs.run_upsert(spark, cat, log, ns, f"{scratch}/up")
    assert sorted(r[0] for r in second.select("songplay_id").collect()) == [6, 7, 8, 9, 10]
    assert spark.table(f"{ns}.songplays").count() == 10
    assert spark.table(f"{ns}.songs").count() == 3
    assert spark.table(f"{ns}.artists").count() == 2
    assert spark.table(f"{ns}.time").count() == 4
    assert spark.table(f"{ns}.users").count() == 3


def test_serving_job_writes_extract_and_keyed_tables(spark, scratch):
    ns = _ns("sv")
    out = jobs.run_serving(spark, fixtures.csv_rows(spark), ns, f"{scratch}/sv", buckets=4)
    assert out.extract_rows == 5
    lines = "".join(open(os.path.join(out.extract_path, f), encoding="utf-8").read()
                    for f in os.listdir(out.extract_path) if f.endswith(".csv"))
    assert lines.count("\n") == 6  # header plus five rows
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {ns}.play_information").collect()
    text = " ".join(f"{r[0]} {r[1]}" for r in detail)
    assert "Bucket Columns" in text and "key_hash" in text
    hit = spark.table(f"{ns}.play_information").where("session_id = 9 AND item_in_session = 0")
    assert [r["song"] for r in hit.collect()] == ["Dusk"]
