"""Lookup tables from raw CSV event files. All file contents are made up for the test."""

import csv
import os

import pytest

from cadence.operators.sinks import read_keyed
from cadence.plans import jobs, serving
from cadence.schemas import CSV_FIELDS
from cadence.sources.files import scan_csv_tree
from cadence.streaming.lookups import lookup_tables_stream, read_lookup_tables
from cadence.streaming.sources import csv_stream

ODD = ['two\nlines', 'three\r\nmore\n', ' spaces ', 'a,b', 'say "hi"', "", '"', "ロナ\n"]


def _row(session, item, user, song, artist="Ash", first="Ann"):
    values = {"artist": artist, "firstName": first, "itemInSession": item, "length": "200.25", "sessionId": session, "song": song, "userId": user}
    return [str(values.get(c, "")) for c in CSV_FIELDS]


FILES = {
    "deep/er/2018-11-02.csv": [_row(1, i, 7, song) for i, song in enumerate(ODD)] + [_row(1, 0, 7, "later\nin the file"), _row(2, 0, "", "no user")],
    "2018-11-03.csv": [_row(1, 1, 7, "a later file wins", first="Bo\nb"), _row(1, 9, 8, "gone", artist="")],
    "zz/2018-11-01.csv": [_row(1, 1, 7, "an earlier file loses"), _row(3, 3, "x", "bad user"), _row(3, 3, 9, ODD[0])],
}


def _write(root, names):
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([CSV_FIELDS, *FILES[name]])


def _expected():
    """The tables by writing every row in file order into dictionaries."""
    info, plays, listeners = {}, {}, {}
    for name in sorted(FILES, key=os.path.basename):
        for values in FILES[name]:
            r = dict(zip(CSV_FIELDS, values))
            if r["artist"]:
                session, item, who = int(r["sessionId"]), int(r["itemInSession"]), (r["firstName"], r["lastName"])
                info[session, item] = (r["artist"], r["song"], "200.25000")
                if r["userId"].isdigit():
                    plays[int(r["userId"]), session, item] = (r["artist"], r["song"], *who)
                    listeners[r["song"], int(r["userId"])] = who
    tables = {"play_information": info, "user_plays": plays, "songs_played": listeners}
    return {name: sorted(tuple(map(str, (*k, *v))) for k, v in table.items()) for name, table in tables.items()}


def _rows(tables):
    return {name: sorted(tuple(map(str, r)) for r in t.select(*serving.LOOKUPS[name].keys, *serving.LOOKUPS[name].values).collect()) for name, t in tables.items()}


def test_fields_and_line_order_survive(spark, scratch):
    _write(scratch, FILES)
    rows = scan_csv_tree(spark, scratch).orderBy("csv_file", "line_no").collect()
    assert [[r[c] for c in CSV_FIELDS] for r in rows] == [v for name in sorted(FILES, key=os.path.basename) for v in FILES[name]]


def test_load_from_files(spark, scratch):
    _write(f"{scratch}/in", FILES)
    made = jobs.run_serving_files(spark, f"{scratch}/in", f"raw_{os.path.basename(scratch).replace('-', '_').lower()}", f"{scratch}/out", buckets=2)
    assert made.extract_rows == sum(r[0] != "" for rows in FILES.values() for r in rows)
    assert _rows({name: read_keyed(spark, table) for name, table in made.tables.items()}) == _expected()


@pytest.mark.parametrize("order", [[0, 1, 2], [1, 2, 0]])
def test_stream_in_any_order_and_after_a_replay(spark, scratch, order):
    def run():
        lookup_tables_stream(spark, csv_stream(spark, f"{scratch}/in", "csv", max_files=1), f"{scratch}/out", f"{scratch}/ck", compact_every=1)

    for k in order:
        name = list(FILES)[k]
        _write(f"{scratch}/in", [name])
        os.utime(f"{scratch}/in/{name}", (1_500_000_000 - k, 1_500_000_000 - k))  # looks years late
        run()
    assert _rows(read_lookup_tables(spark, f"{scratch}/out")) == _expected()
    assert len(os.listdir(f"{scratch}/out/songs_played/bases")) == 2  # superseded ones are gone
    # As after a crash: the last batch was stored but not committed, so it runs again.
    for f in ("2", ".2.crc"):
        os.remove(f"{scratch}/ck/commits/{f}")
    run()
    assert _rows(read_lookup_tables(spark, f"{scratch}/out")) == _expected()


def test_stream_seldom_writes_whole_tables(spark, scratch):
    batches = 6
    for n in range(batches):  # each file brings one new song
        os.makedirs(f"{scratch}/in", exist_ok=True)
        with open(f"{scratch}/in/2018-11-{n + 1:02}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([CSV_FIELDS, _row(1, n, 7, f"song {n}")])
    lookup_tables_stream(spark, csv_stream(spark, f"{scratch}/in", "csv", max_files=1), f"{scratch}/out", f"{scratch}/ck", compact_every=2)
    assert spark.read.parquet(f"{scratch}/out/songs_played/bases/batch_id=5").count() == 2  # not all six
    assert os.listdir(f"{scratch}/out/songs_played/runs") == ["batch_id=4"]  # a batch that is merged is stored only once
    songs = read_lookup_tables(spark, f"{scratch}/out")["songs_played"]
    assert sorted(r["song"] for r in songs.collect()) == [f"song {n}" for n in range(batches)]
