"""Streaming jobs on the micro fixture: files land in two waves (the second with a late
file), the job is stopped and restarted between waves, and the result equals the batch
builder over all rows."""

import pytest
from pyspark.sql import functions as F

from cadence.operators.merge import upsert_columns
from cadence.plans import serving, star
from cadence.streaming import jobs as sj
from cadence.streaming.sources import csv_stream, log_stream
from tests import fixtures

LATE = [  # a play from early November that arrives in the last wave
    ("NextSong", 1541000000000, "2", 5, 0, "paid", "Dawn", "Ash", 200.25),
    ("NextSong", 1541000000000, "2", 5, 0, "paid", "Dawn", "Ash", 200.25),
]


def _waves(spark):
    first = fixtures.log(spark, fixtures.EVENTS[:3]).withColumn("log_file", F.lit("log_data/a.json"))
    second = fixtures.log(spark, fixtures.EVENTS[3:]).withColumn("log_file", F.lit("log_data/b.json"))
    late = fixtures.log(spark, LATE).withColumn("log_file", F.lit("log_data/late.json"))
    return [first, second.unionByName(late)]


def _run_in_waves(waves, landing, run):
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(landing)
        run()
        run()  # a restart with nothing new changes nothing


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_fact_stream_equals_full_reload(spark, scratch):
    cat = fixtures.catalog(spark)
    waves = _waves(spark)
    _run_in_waves(waves, f"{scratch}/in", lambda: sj.refresh_fact_stream(
        spark, log_stream(spark, f"{scratch}/in"), cat, f"{scratch}/out", f"{scratch}/ck"))
    everything = waves[0].unionByName(waves[1])
    assert _same(sj.read_fact(spark, f"{scratch}/out"), star.fact_refresh(everything, cat))


def test_plays_per_hour_counts_late_rows(spark, scratch):
    waves = _waves(spark)
    _run_in_waves(waves, f"{scratch}/in", lambda: sj.plays_per_hour_stream(
        spark, log_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    got = {str(r["window_start"]): r["plays"] for r in sj.read_plays_per_hour(spark, f"{scratch}/out").collect()}
    assert sum(got.values()) == 7
    assert got["2018-10-31 15:00:00"] == 2  # the late play counts in its own hour


def test_distinct_events_stream_removes_repeated_lines(spark, scratch):
    waves = _waves(spark)
    _run_in_waves(waves, f"{scratch}/in", lambda: sj.distinct_events_stream(
        spark, log_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    assert sj.read_distinct_events(spark, f"{scratch}/out").count() == 7


@pytest.mark.parametrize("compact_every", [1, 8])
def test_users_stream_equals_batch_upsert(spark, scratch, compact_every):
    waves = _waves(spark)
    known = fixtures.known_users(spark)
    _run_in_waves(waves, f"{scratch}/in", lambda: sj.dimension_stream(
        spark, log_stream(spark, f"{scratch}/in"), known, f"{scratch}/users", f"{scratch}/time", f"{scratch}/ck",
        compact_every=compact_every))
    got = sj.read_users(spark, f"{scratch}/users", known)
    plays = star.filter_known_users(waves[0].unionByName(waves[1]), "bigint").select(
        "user_id", *star.PLAY_ORDER, F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
    )
    assert _same(got, upsert_columns(known, plays, ["user_id"], ["level"], list(star.PLAY_ORDER)))
    assert sj.read_time(spark, f"{scratch}/time").count() == 5


@pytest.mark.parametrize("split,compact_every", [(2, 8), (4, 1), (4, 2)])
def test_serving_stream_latest_row_wins(spark, scratch, split, compact_every):
    rows = fixtures.csv_rows(spark)
    waves = [rows.where(F.col("line_no") <= split), rows.where(F.col("line_no") > split)]
    _run_in_waves(waves, f"{scratch}/in", lambda: sj.serving_stream(
        spark, csv_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", compact_every=compact_every))
    expected = serving.play_information(serving.event_extract(rows, keep_position=True))
    assert _same(sj.read_serving(spark, f"{scratch}/out"), expected)
