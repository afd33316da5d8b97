"""Star-schema tables: the ``songplays`` fact and the users, songs, artists and time dimensions.

Four load profiles build the same star but differ in how a play is matched to a song, what
happens to unmatched plays, the fact id, the time key and the weekday numbering:

============  =======================  ===================  ==================  ==============
profile       song match               unmatched play       fact id             time key
============  =======================  ===================  ==================  ==============
lake          artist name and title    dropped              sparse 64-bit id    epoch ms
warehouse     title only               dropped              NULL                whole seconds
refresh       title, artist, seconds   kept with NULL ids   MD5 of session+time one per fact row
upsert        title, artist, duration  kept with NULL ids   1, 2, 3 ...         epoch ns
============  =======================  ===================  ==================  ==============

Every builder is a pure function from DataFrames to a DataFrame; the jobs do the I/O.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import (
    calendar_parts, epoch_nanos, event_time_millis, event_time_seconds, hash_key, trimmed_int,
    unique_id,
)
from cadence.operators.merge import first_per_key, serial_id
from cadence.operators.relational import (
    filter_known_users, filter_plays, join_by_title, join_catalog_left, lookup_first_match,
)

# Arrival order of log rows: the order a file-by-file loader sees them in.
PLAY_ORDER = ("arrived_at", "log_file", "ts", "itemInSession")
# The remaining log columns, which break ties in that order so that serial ids repeat
# exactly from run to run (tied rows are interchangeable, but ids should not wander).
TIE_BREAK = (
    "sessionId", "userId", "song", "artist", "length", "level", "firstName", "lastName", "gender",
    "location", "userAgent", "auth", "method", "page", "registration", "status",
)


def _no_nan(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


# ---------------------------------------------------------------- songs and artists


def songs_distinct(records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) catalog rows."""
    return records.select("song_id", "title", "artist_id", "year", "duration").distinct()


def first_records(records: DataFrame) -> DataFrame:
    """The first record of each catalog file (record_no 0), as a row-by-row loader reads it."""
    return records.where(F.col("record_no") == 0)


def songs_first(records: DataFrame) -> DataFrame:
    """One row per song id: the first-file record wins (smallest song_file)."""
    return first_per_key(
        first_records(records), ["song_id"], ["song_file"], ["title", "artist_id", "year", "duration"]
    ).select("song_id", "title", "artist_id", "year", "duration")


def _artist_cols(df: DataFrame) -> DataFrame:
    return df.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )


def artists_distinct(records: DataFrame) -> DataFrame:
    """Distinct artist rows; an artist with two location spellings appears twice."""
    return _artist_cols(records).distinct()


def artists_first(records: DataFrame) -> DataFrame:
    """One row per artist id, all fields from its record in the smallest song_file.

    Missing coordinates are NULL, never NaN."""
    picked = first_per_key(
        first_records(records), ["artist_id"], ["song_file"],
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return _artist_cols(picked).withColumns({"latitude": _no_nan("latitude"), "longitude": _no_nan("longitude")})


# ---------------------------------------------------------------- users


def users_distinct(log: DataFrame) -> DataFrame:
    """Distinct profile rows of plays, user id as given; a level change gives a second row."""
    return filter_plays(log).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()


def users_warehouse(log: DataFrame) -> DataFrame:
    """Distinct profile rows of plays by identified listeners, id as a trimmed integer."""
    return filter_known_users(log, "int").select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()


def user_first_last(known_plays: DataFrame, order=PLAY_ORDER) -> DataFrame:
    """Per user: profile of the first play and level of the last play, in load order.

    Ties on the order go to the smallest profile for the first play and the greater level
    for the last. Both are partial aggregations, so a very active user is no hot spot."""
    return known_plays.groupBy("user_id").agg(
        F.min(F.struct(*order, "firstName", "lastName", "gender", "level")).alias("_first"),
        F.max(F.struct(*order, "level")).alias("_last"),
    ).select(
        "user_id", F.col("_first.firstName").alias("first_name"), F.col("_first.lastName").alias("last_name"),
        F.col("_first.gender").alias("gender"), F.col("_last.level").alias("level"),
    )


def users_current(log: DataFrame) -> DataFrame:
    """One row per identified listener: first-seen name and gender, latest level."""
    return user_first_last(filter_known_users(log, "bigint"))


# ---------------------------------------------------------------- time


def time_dim(log: DataFrame, key: str) -> DataFrame:
    """One row per distinct play time, with calendar fields.

    ``key='millis'``: epoch-ms key, weekday Sunday = 1 (lake).
    ``key='seconds'``: whole-second timestamp key, weekday Sunday = 0 (warehouse).
    ``key='nanos'``: epoch-ns key, weekday Monday = 0 (row-wise load)."""
    plays = filter_plays(log)
    if key == "millis":
        ts = plays.select("ts").distinct()
        return ts.select(F.col("ts").alias("start_time"), *calendar_parts(event_time_millis("ts"), "sunday1"))
    if key == "seconds":
        st = plays.select(event_time_seconds("ts").alias("start_time")).distinct()
        return st.select("start_time", *calendar_parts("start_time", "sunday0"))
    if key == "nanos":
        ts = plays.select("ts").distinct()
        return ts.select(epoch_nanos("ts").alias("start_time"), *calendar_parts(event_time_millis("ts"), "monday0"))
    raise ValueError("key must be 'millis', 'seconds' or 'nanos'")


def time_dim_from_fact(fact: DataFrame) -> DataFrame:
    """One time row per fact row (no deduplication); month and weekday (Sunday = 0) as text."""
    t = F.col("start_time")
    return fact.select(
        "start_time", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), F.weekofyear(t).alias("week"),
        F.month(t).cast("string").alias("month"), F.year(t).alias("year"),
        (F.dayofweek(t) - 1).cast("string").alias("weekday"),
    )


# ---------------------------------------------------------------- facts


def catalog_pairs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every (artist name, title) -> (artist_id, song_id) pair of the lake rule.

    One row per artists row and songs row sharing an artist id; joining the plays to this
    once replaces two joins of the plays and shuffles the plays only once."""
    return artists.select("artist_id", "name").join(songs.select("artist_id", "title", "song_id"), "artist_id")


def fact_lake(log: DataFrame, songs: DataFrame, artists: DataFrame, keep_level: bool = False) -> DataFrame:
    """Plays matched by artist name, then by (artist_id, title); unmatched plays dropped.

    One row per play and matching (artists row, songs row) pair. Adds year and month of the
    play time, which is what a join to the time table would add."""
    plays = filter_plays(log)
    pairs = catalog_pairs(songs, artists)
    joined = plays.join(pairs, (plays["artist"] == pairs["name"]) & (plays["song"] == pairs["title"]), "inner")
    t = event_time_millis("ts")
    cols = [
        unique_id().alias("songplay_id"), F.col("ts").alias("start_time"), F.col("userId").alias("user_id"),
        *([F.col("level")] if keep_level else []),
        pairs["song_id"], pairs["artist_id"], F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), F.year(t).alias("year"), F.month(t).alias("month"),
    ]
    return joined.select(*cols)


def _fact_columns(songplay_id: Column, start_time: Column) -> list[Column]:
    return [
        songplay_id.alias("songplay_id"), start_time.alias("start_time"),
        trimmed_int("userId", "int").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    ]


def fact_warehouse(log: DataFrame, records: DataFrame) -> DataFrame:
    """Plays matched on title alone against undeduplicated catalog records; whole-second
    start time; NULL fact id; unmatched plays dropped."""
    joined = join_by_title(filter_plays(log), records)
    return joined.select(*_fact_columns(F.lit(None).cast("bigint"), event_time_seconds("ts")))


def fact_refresh(log: DataFrame, records: DataFrame) -> DataFrame:
    """Every play, with ids from each record equal in title, artist name and whole seconds;
    hashed fact id of session and whole-second start time."""
    joined = join_catalog_left(filter_plays(log), records)
    start = event_time_seconds("ts")
    return joined.select(*_fact_columns(hash_key("sessionId", start), start))


def fact_upsert(log: DataFrame, songs: DataFrame, artists: DataFrame, start: int | Column = 1) -> DataFrame:
    """Exactly one row per play; ids of the lowest exact (title, artist, duration) match or
    NULL; consecutive ids from ``start`` in load order; millisecond start time."""
    matched = lookup_first_match(filter_plays(log), songs, artists)
    order = [F.col(c).asc_nulls_first() for c in (*PLAY_ORDER, *TIE_BREAK)]
    numbered = serial_id(matched, order, start, "_serial")
    return numbered.select(*_fact_columns(F.col("_serial"), event_time_millis("ts")))
