"""Stored tables over time: versions that expire, erased listeners, late catalogs, damaged lines,
past profiles and day sketches. All rows are made up for the test."""

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators import sinks
from cadence.plans import erasure, jobs, serving, star
from cadence.plans.repair import apply_late_catalog
from cadence.schemas import EXTRACT_FIELDS, LOG_JSON
from cadence.sources.quarantine import load_log_lines
from cadence.streaming import jobs as streams
from cadence.streaming.active import active_listeners, active_listeners_stream, listeners_between, stored_days
from cadence.streaming.sources import log_stream
from tests import fixtures


def _name(label):
    return f"{label}_{uuid.uuid4().hex[:8]}"


def test_erased_listeners_leave_no_copy(spark, scratch):
    ids = ["15", " 15", "15.0", "150", "", None, "1.5", "x15", "-15"]
    users = spark.createDataFrame([(u, f"name{i}", i % 2) for i, u in enumerate(ids)], "user_id string, first_name string, part int")
    sinks.write_partitioned(users, f"{scratch}/users", ["part"])
    extract = spark.createDataFrame([tuple(u if c == "userId" else f"{c} {i}\n" for c in EXTRACT_FIELDS) for i, u in enumerate(ids)], ", ".join(f"{c} string" for c in EXTRACT_FIELDS))
    sinks.write_csv_quoted(extract, f"{scratch}/extract")
    namespace, lookup = _name("erasure"), serving.LOOKUPS["songs_played"]
    sinks.create_namespace(spark, namespace, f"{scratch}/namespace")
    played = spark.createDataFrame([("a", 15, "secret", "x"), ("a", 150, "b", "x"), ("b", 15, "secret", "x")], "song string, user_id int, firstname string, lastname string")
    sinks.write_keyed(played, f"{namespace}.played", f"{scratch}/played", lookup.partition_key, lookup.clustering, 3)
    stored = [
        erasure.parquet_folder(spark, "users", f"{scratch}/users", "user_id", ["part"]),
        erasure.quoted_csv(spark, "extract", f"{scratch}/extract", "userId", EXTRACT_FIELDS),
        erasure.keyed_table(spark, "played", f"{namespace}.played", "user_id", lookup)]
    report = [tuple(r) for r in erasure.erase_listeners(spark, stored, [15]).collect()]
    assert report == [("users", 3, 6), ("extract", 3, 6), ("played", 2, 1)]
    assert [tuple(r)[1:] for r in erasure.erase_listeners(spark, stored, [15]).collect()] == [(0, 6), (0, 6), (0, 1)]
    assert {r["user_id"] for r in stored[0].read().collect()} == {"150", "", None, "1.5", "x15", "-15"}
    assert "Num Buckets" in {r["col_name"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.played").collect()}
    assert spark.read.parquet(f"{scratch}/played").where("firstname = 'secret'").count() == 0
    shared = spark.conf.get("spark.checkpoint.dir")
    assert not [f for f in os.listdir(shared) if f.startswith(("kept_users", "kept_extract", "kept_played"))]


def test_a_late_catalog_repairs_the_fact_once(spark, scratch):
    records, log, namespace = fixtures.catalog(spark), fixtures.log(spark), _name("repair")
    early = F.col("song_file") <= sorted(r["song_file"] for r in records.collect())[1]
    jobs.run_refresh(spark, records.where(early), log, namespace, scratch)
    before = Counter(map(tuple, spark.table(f"{namespace}.songplays").collect()))
    after = Counter(map(tuple, star.fact_refresh(log, records).collect()))
    late = (f"{namespace}.songplays", log, records.where(early), records.where(~early))
    changes = Counter(map(tuple, apply_late_catalog(spark, *late).collect()))
    assert changes == Counter({("added", *k): n for k, n in (after - before).items()} | {("removed", *k): n for k, n in (before - after).items()})
    assert changes and Counter(map(tuple, spark.table(f"{namespace}.songplays").collect())) == after
    assert apply_late_catalog(spark, *late).count() == 0
    assert Counter(map(tuple, spark.table(f"{namespace}.songplays").collect())) == after


def test_a_repair_reads_the_log_twice_and_keeps_repeats_and_plays_without_session(spark, scratch):
    unnumbered = [("NextSong", 1541289600250, "1", None, 0, "free", "Dusk", "Ash", 240.25)] * 3
    unnumbered += [("NextSong", 1541289600250, "1", None, 1, "free", "Dawn", "Ash", 200.25)] * 2
    records, log, namespace = fixtures.catalog(spark), fixtures.log(spark, [*fixtures.EVENTS, *unnumbered]), _name("repair")
    early = F.col("song_file") < "song_data/C"
    jobs.run_refresh(spark, records.where(early), log, namespace, scratch)
    before = Counter(map(tuple, spark.table(f"{namespace}.songplays").collect()))
    after = Counter(map(tuple, star.fact_refresh(log, records).collect()))
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    changes = apply_late_catalog(
        spark, f"{namespace}.songplays", log.mapInArrow(counted, log.schema), records.where(early), records.where(~early))
    assert rows_read.value == 2 * log.count()
    got = Counter(map(tuple, changes.collect()))
    assert got == Counter({("added", *k): n for k, n in (after - before).items()} | {("removed", *k): n for k, n in (before - after).items()})
    assert max(got.values()) == 3
    assert Counter(map(tuple, spark.table(f"{namespace}.songplays").collect())) == after


def test_damaged_lines_are_set_aside(spark, scratch):
    good = ['{"song":"two\\nlines \\"é\\"","ts":5}', ' {"ts":null,"length":1.5,"other":[{}]} ', "{}"]
    bad = {'{"song":"a"': "not_json", '{"ts":1}{"ts":1}': "not_json", '{"ts":1},{"ts":2}': "not_json", '{"ts":1}],[{"ts":2}': "not_json",
           '[{"ts":1}]': "not_json", "": "not_json", "null": "not_json", "5": "not_json", '{"ts":"unknown"}': "wrong_type", '{"length":"long"}': "wrong_type"}
    os.makedirs(f"{scratch}/in/log data/2018")
    with open(f"{scratch}/in/log data/2018/a.json", "w", encoding="utf-8") as f:
        f.write("\n".join([*good, *bad]))
    rows = load_log_lines(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert {r["raw_line"]: r["reason"] for r in rows if r["reason"]} == bad
    kept = [r for r in rows if not r["reason"]]
    assert len(kept) == 3 and {r["song"] for r in kept} == {'two\nlines "é"', None} and all(r["raw_line"] is None for r in kept)
    assert all(r[c] is None for r in rows if r["reason"] for c in LOG_JSON.fieldNames())


def _days(spark, listeners):
    rows = [("NextSong", f" {u}", 86_400_000 * day, f"file{day}", 0) for day, users in listeners.items() for u in users]
    frame = spark.createDataFrame(rows, "page string, userId string, ts long, log_file string, itemInSession long")
    return fixtures.log(spark).limit(0).unionByName(frame, allowMissingColumns=True)


def test_ranges_of_days_from_stored_sketches(spark, scratch):
    listeners = {100: range(3000), 101: range(2000, 4000), 106: range(10), 107: range(5000, 5100), 131: range(1)}
    for wave in ([107, 100], [131, 106], [101]):  # late days change later ranges
        _days(spark, {d: listeners[d] for d in wave}).repartition(1).write.mode("append").parquet(f"{scratch}/in")
        active_listeners_stream(spark, log_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", compact_every=2)
    for row in active_listeners(spark, f"{scratch}/out").collect():
        day = row["day"].toordinal() - 719_163
        for name, days in (("daily", 1), ("weekly", 7), ("monthly", 30)):
            exact = len({u for d, users in listeners.items() if day - days < d <= day for u in users})
            assert abs(row[name] / exact - 1) < 0.05
    days = stored_days(spark, f"{scratch}/out")
    assert days.count() == 5
    assert abs(listeners_between(days, "1970-04-11", "1970-04-12").first()[0] / 4000 - 1) < 0.05


def test_repeated_lines_vanish_across_batches(spark, scratch):
    log = _days(spark, {1: range(20), 2: range(5)})
    for part in (log, log.where("log_file = 'file1'"), log.limit(0)):
        part.unionByName(part).repartition(1).write.mode("append").parquet(f"{scratch}/in")
        streams.distinct_events_stream(spark, log_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck")
    assert streams.read_distinct_events(spark, f"{scratch}/out").count() == 25
