"""Readers and writers: raw JSON and CSV trees, quoted CSV, partitioned Parquet, staging."""

import json
import os

from pyspark.sql import functions as F

from cadence.operators import sinks
from cadence.plans import serving
from cadence.schemas import EXTRACT_FIELDS, SONG_JSON
from cadence.sources import files
from tests import fixtures
from tests.compare import plan_text


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def _song(i, title):
    return json.dumps({"num_songs": 1, "artist_id": f"AR{i}", "artist_latitude": None, "artist_longitude": None,
                       "artist_location": "", "artist_name": f"Name {i}", "song_id": f"SO{i}", "title": title,
                       "duration": 100.5 + i, "year": 0}, ensure_ascii=False)


def test_catalog_tree_positions_and_first_record(spark, scratch):
    root = f"{scratch}/song_data"
    _write(f"{root}/A/B/C/TR1.json", [_song(1, "Ünïcode, \"quoted\"")])
    _write(f"{root}/A/B/D/TR2.json", [_song(2, "Two"), _song(3, "Three")])
    records = files.scan_song_files(spark, root)
    got = sorted((os.path.basename(r["song_file"]), r["record_no"], r["song_id"]) for r in records.collect())
    assert got == [("TR1.json", 0, "SO1"), ("TR2.json", 0, "SO2"), ("TR2.json", 1, "SO3")]
    assert records.where(F.col("song_id") == "SO1").first()["title"] == 'Ünïcode, "quoted"'
    first = sorted(r["song_id"] for r in files.scan_first_record(spark, root).collect())
    assert first == ["SO1", "SO2"]
    assert files.scan_json_tree(spark, root, SONG_JSON).count() == 3
    assert files.scan_json_glob(spark, f"{root}/*/*/*/*.json", SONG_JSON).count() == 3
    manifest = files.source_manifest(spark, root)
    assert manifest.count() == 2


def test_log_tree_carries_file_and_arrival(spark, scratch):
    root = f"{scratch}/log_data"
    line = json.dumps({"artist": "A", "page": "NextSong", "ts": 1541289600250, "userId": " 15", "sessionId": 3})
    _write(f"{root}/2018/11/2018-11-04-events-000.json", [line, line, "{not json"])
    log = files.scan_log_files(spark, root)
    rows = log.collect()
    assert len(rows) == 3
    assert all(r["log_file"].endswith("2018-11-04-events-000.json") and r["arrived_at"] is not None for r in rows)
    assert sorted(r["userId"] or "" for r in rows) == ["", " 15", " 15"]


def test_csv_tree_reads_every_directory(spark, scratch):
    header = ",".join(["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                       "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId"])
    row = (
        '"Ash","Logged In","Ann","F","0","Lee","200.25","free","Oslo, NO","PUT","NextSong",'
        '"1.5E12","7","Dawn","200","1","1"'
    )
    _write(f"{scratch}/event_data/2018-11/a.csv", [header, row])
    _write(f"{scratch}/event_data/2018-12/deeper/b.csv", [header, row, row.replace('"Ash"', '""')])
    df = files.scan_csv_tree(spark, f"{scratch}/event_data")
    assert df.count() == 3
    assert df.where(F.col("artist") == "").count() == 1
    assert df.where(F.col("location") == "Oslo, NO").count() == 3


def test_quoted_csv_round_trip_is_exact(spark, scratch):
    # Odd text made up for the test: quotes, commas, spaces, empty strings, non-ASCII, a newline.
    odd = ['  lead', 'trail  ', 'a,b', 'say "hi"', '', 'ロナ', 'two\nlines', '""', 'x']
    rows = [tuple(odd[(i + j) % len(odd)] for j in range(len(EXTRACT_FIELDS))) for i in range(len(odd))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXTRACT_FIELDS))
    path = f"{scratch}/extract"
    sinks.write_csv_quoted(df, path)
    back = sinks.read_csv_quoted(spark, path, EXTRACT_FIELDS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in parts)
    assert text.startswith('"artist","firstName"') or text.startswith("artist,firstName")
    assert '"say ""hi"""' in text


def test_partitioned_write_keeps_types_and_prunes(spark, scratch):
    df = spark.createDataFrame(
        [("SO1", "Dawn", "007", 0, 1.5), ("SO2", "Dusk", "AR2", 2001, 2.5)],
        "song_id string, title string, artist_id string, year bigint, duration double",
    )
    path = f"{scratch}/songs"
    sinks.write_partitioned(df, path, ["year", "artist_id"])
    schema = "song_id string, title string, artist_id string, year bigint, duration double"
    back = files.scan_parquet(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))
    pruned = back.where(F.col("year") == 0)
    plan = plan_text(pruned)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert pruned.count() == 1


def test_extract_rejects_reports_first_failing_field(spark):
    rows = fixtures.csv_rows(spark).withColumn(
        "userId", F.when(F.col("line_no") == 1, F.lit("1.0")).otherwise(F.col("userId"))
    ).withColumn("length", F.when(F.col("line_no") == 2, F.lit("abc")).otherwise(F.col("length")))
    rejects = serving.extract_rejects(serving.event_extract(rows, keep_position=True))
    got = sorted((r["line_no"], r["target"], r["reason"]) for r in rejects.collect())
    assert got == [(1, "songs_played", "userId"), (1, "user_plays", "userId"), (2, "play_information", "length")]
