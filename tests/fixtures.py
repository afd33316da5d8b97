"""A micro fixture of our own: four catalog records and six events that tell the four
load profiles apart. Names, places and ids are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import EVENT_CSV_ROWS, KNOWN_USERS, LISTEN_LOG, SONG_RECORDS

# (song_file, song_id, title, artist_id, artist_name, artist_location, duration, year)
CATALOG = [
    ("song_data/A/A/A/TRA1.json", "SO1", "Dawn", "AR1", "Ash", "Oslo", 200.25, 2001),
    ("song_data/B/B/B/TRB1.json", "SO1", "Dawn", "AR1", "Ash", "Oslo", 200.25, 2001),
    ("song_data/C/C/C/TRC1.json", "SO2", "Dawn", "AR2", "Birch", None, 180.0, 0),
    ("song_data/D/D/D/TRD1.json", "SO3", "Dusk", "AR1", "Ash", "Bergen", 240.125, 2003),
]

# (page, ts, userId, sessionId, itemInSession, level, song, artist, length)
EVENTS = [
    ("NextSong", 1541289600250, "1", 7, 0, "free", "Dawn", "Ash", 200.25),
    ("NextSong", 1541289600750, "1", 7, 1, "free", "Dusk", "Ash", 240.25),
    ("NextSong", 1541376000000, "1", 8, 0, "paid", "Dawn", "Birch", 180.0),
    ("NextSong", 1546214400000, "2", 9, 0, "free", 'Noon, "Live"', "Cedar", 99.0),
    ("NextSong", 1546214400000, "2", 9, 0, "free", "Dusk", "Ash", 300.0),
    ("Home", 1546214460000, "", 10, 0, "free", None, None, None),
]

PROFILE = {"1": ("Ann", "Lee", "F"), "2": ("Bo", "Kim", "M"), "": (None, None, None)}
ARRIVED = dt.datetime(2019, 1, 2, 0, 0, 0)


def catalog(spark: SparkSession) -> DataFrame:
    rows = [
        (f, 0, 1, aid, 59.9 if aid == "AR1" else None, 10.7 if aid == "AR1" else None, loc, name, sid, title, dur, year)
        for f, sid, title, aid, name, loc, dur, year in CATALOG
    ]
    return spark.createDataFrame(rows, SONG_RECORDS)


def log(spark: SparkSession, events=EVENTS) -> DataFrame:
    rows = []
    for i, (page, ts, uid, sid, item, level, song, artist, length) in enumerate(events):
        first, last, gender = PROFILE[uid]
        rows.append((
            "log_data/2018/11/2018-11-04-events-000.json", ARRIVED, artist,
            "Logged In" if uid else "Logged Out", first, gender, item, last, length, level,
            "Town, ZZ" if uid else None, "PUT", page, 1.5e12 if uid else None, sid, song, 200, ts,
            '"Agent 1"', uid,
        ))
    return spark.createDataFrame(rows, LISTEN_LOG)


def csv_rows(spark: SparkSession, events=EVENTS) -> DataFrame:
    rows = []
    for i, (page, ts, uid, sid, item, level, song, artist, length) in enumerate(events):
        first, last, gender = PROFILE[uid]
        rows.append((
            "event_data/2018-11-04-events-000.csv", i + 1, artist or "", "Logged In", first or "", gender or "",
            str(item), last or "", "" if length is None else str(length), level, "Town, ZZ", "PUT", page,
            "1500000000000.0", str(sid), song or "", "200", str(ts), uid,
        ))
    return spark.createDataFrame(rows, EVENT_CSV_ROWS)


def known_users(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Ann", "Lee", "F", "free"), (3, "Cy", "Day", None, None)], KNOWN_USERS)
