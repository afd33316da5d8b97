"""Declared schemas of the inputs, and table specs of the staging, star and lookup tables.

Every reader passes a declared schema, so no job pays for a schema-inference pass over
the raw files, and every table spec drives DDL, casts and quality checks from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One catalog record as written in a catalog JSON file.
SONG_JSON = struct(
    ("num_songs", L), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", L),
)

# One event as written on a line of a log JSON file.
LOG_JSON = struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S),
)

# The landed catalog: one row per JSON record, with its file and position in the file.
SONG_RECORDS = struct(("song_file", S), ("record_no", I), *[(f.name, f.dataType) for f in SONG_JSON])

# The landed event log: one row per JSON line, with its file and arrival time.
LISTEN_LOG = struct(("log_file", S), ("arrived_at", T.TimestampType()), *[(f.name, f.dataType) for f in LOG_JSON])

# Field order of the raw CSV event files; every field is text.
CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
EVENT_CSV_ROWS = struct(("csv_file", S), ("line_no", L), *[(n, S) for n in CSV_FIELDS])

# The eleven extract columns, as positions of the raw CSV fields, in extract order.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
EXTRACT_FIELDS = [CSV_FIELDS[i] for i in EXTRACT_POSITIONS]

KNOWN_USERS = struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))

INPUT_SCHEMAS = {
    "song_records": SONG_RECORDS,
    "listen_log": LISTEN_LOG,
    "event_csv_rows": EVENT_CSV_ROWS,
    "known_users": KNOWN_USERS,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's typed columns, declared key, required columns and text widths (bytes)."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.columns)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


TEXT_WIDTH = 256  # declared byte width of the warehouse's text columns


def _widths(columns: tuple[tuple[str, str], ...]) -> dict[str, int]:
    return {n: TEXT_WIDTH for n, t in columns if t == "string"}


_STAGING_EVENTS_COLS = (
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "decimal(18,0)"),
    ("level", "string"), ("location", "string"), ("method", "string"), ("page", "string"),
    ("registration", "float"), ("sessionId", "int"), ("song", "string"), ("status", "string"),
    ("ts", "bigint"), ("userAgent", "string"), ("userId", "int"),
)
_STAGING_SONGS_COLS = (
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "decimal(18,0)"),
    ("artist_longitude", "decimal(18,0)"), ("artist_location", "string"), ("artist_name", "string"),
    ("song_id", "string"), ("title", "string"), ("duration", "decimal(18,0)"), ("year", "int"),
)

STAGING_EVENTS = TableSpec("staging_events", _STAGING_EVENTS_COLS, widths=_widths(_STAGING_EVENTS_COLS))
STAGING_SONGS = TableSpec("staging_songs", _STAGING_SONGS_COLS, widths=_widths(_STAGING_SONGS_COLS))

# Ordered field paths of the event log: path i feeds staging column i.
EVENT_JSON_PATHS = [f"$['{name}']" for name, _ in _STAGING_EVENTS_COLS]

SONGPLAYS = TableSpec(
    "songplays",
    (("songplay_id", "bigint"), ("start_time", "timestamp"), ("user_id", "int"), ("level", "string"),
     ("song_id", "string"), ("artist_id", "string"), ("session_id", "bigint"),
     ("location", "string"), ("user_agent", "string")),
    key=("songplay_id",),
    not_null=("start_time", "user_id", "song_id", "artist_id"),
)
USERS = TableSpec(
    "users",
    (("user_id", "int"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
     ("level", "string")),
    key=("user_id",), not_null=("user_id",),
)
SONGS = TableSpec(
    "songs",
    (("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
     ("duration", "decimal(10,5)")),
    key=("song_id",), not_null=("song_id", "artist_id"),
)
ARTISTS = TableSpec(
    "artists",
    (("artist_id", "string"), ("name", "string"), ("location", "string"),
     ("latitude", "decimal(15,6)"), ("longitude", "decimal(15,6)")),
    key=("artist_id",), not_null=("artist_id",),
)
TIME = TableSpec(
    "time",
    (("start_time", "timestamp"), ("hour", "int"), ("day", "int"), ("week", "int"), ("month", "int"),
     ("year", "int"), ("weekday", "int")),
    key=("start_time",), not_null=("start_time",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)

# Lookup tables of the serving profile: partition key, clustering key, other columns.
PLAY_INFORMATION = TableSpec(
    "play_information",
    (("session_id", "int"), ("item_in_session", "int"), ("artist", "string"), ("song", "string"),
     ("length", "decimal(18,5)")),
    key=("session_id", "item_in_session"),
)
USER_PLAYS = TableSpec(
    "user_plays",
    (("user_id", "int"), ("session_id", "int"), ("item_in_session", "int"), ("artist", "string"),
     ("song", "string"), ("firstname", "string"), ("lastname", "string")),
    key=("user_id", "session_id", "item_in_session"),
)
SONGS_PLAYED = TableSpec(
    "songs_played",
    (("song", "string"), ("user_id", "int"), ("firstname", "string"), ("lastname", "string")),
    key=("song", "user_id"),
)

# Tables of the hourly refresh: hashed text fact id; time keeps month and weekday as text.
REFRESH_SONGPLAYS = TableSpec(
    "songplays",
    (("songplay_id", "string"), ("start_time", "timestamp"), ("user_id", "int"), ("level", "string"),
     ("song_id", "string"), ("artist_id", "string"), ("session_id", "bigint"),
     ("location", "string"), ("user_agent", "string")),
    key=("songplay_id",),
)
REFRESH_USERS = TableSpec(
    "users",
    (("user_id", "string"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
     ("level", "string")),
    key=("user_id",),
)
REFRESH_SONGS = TableSpec(
    "songs",
    (("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "bigint"),
     ("duration", "double")),
    key=("song_id",),
)
REFRESH_ARTISTS = TableSpec(
    "artists",
    (("artist_id", "string"), ("name", "string"), ("location", "string"), ("latitude", "double"),
     ("longitude", "double")),
)
REFRESH_TIME = TableSpec(
    "time",
    (("start_time", "timestamp"), ("hour", "int"), ("day", "int"), ("week", "int"), ("month", "string"),
     ("year", "int"), ("weekday", "string")),
    key=("start_time",),
)
REFRESH_TABLES = (STAGING_EVENTS, STAGING_SONGS, REFRESH_SONGPLAYS, REFRESH_USERS, REFRESH_SONGS,
                  REFRESH_ARTISTS, REFRESH_TIME)

# Tables of the row-wise upsert load: serial fact id, epoch-nanosecond time key.
UPSERT_SONGPLAYS = TableSpec("songplays", SONGPLAYS.columns, key=("songplay_id",))
UPSERT_USERS = TableSpec(
    "users",
    (("user_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
     ("level", "string")),
    key=("user_id",),
)
UPSERT_SONGS = REFRESH_SONGS
UPSERT_ARTISTS = REFRESH_ARTISTS
UPSERT_TIME = TableSpec(
    "time",
    (("start_time", "bigint"), ("hour", "int"), ("day", "int"), ("week", "int"), ("month", "int"),
     ("year", "int"), ("weekday", "int")),
    key=("start_time",),
)
UPSERT_TABLES = (UPSERT_SONGPLAYS, UPSERT_USERS, UPSERT_SONGS, UPSERT_ARTISTS, UPSERT_TIME)
