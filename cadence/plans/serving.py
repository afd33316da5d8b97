"""Lookup tables for three fixed questions, built from the CSV event extract.

The extract keeps the rows of the CSV event files that name an artist, with eleven text
columns. Each lookup table is keyed for one question and holds the last row written for
each key, as a key-value store keeps the latest write:

* ``play_information`` - (session, item) -> artist, song, length
* ``user_plays``       - (user, session) -> plays in item order, with the user's name
* ``songs_played``     - song -> listeners by user id, repeat listens collapsed

A row whose key fields are not integers, or whose length is not a number, is skipped for
the tables that need those fields only; ``extract_rejects`` reports it with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import strict_decimal, strict_int
from cadence.operators.merge import last_per_key
from cadence.operators.relational import filter_nonempty
from cadence.schemas import EXTRACT_FIELDS

POSITION = ("csv_file", "line_no")  # the order in which rows were written


def event_extract(rows: DataFrame, keep_position: bool = False) -> DataFrame:
    """Rows with a non-empty artist, reduced to the eleven extract columns (text, unchanged)."""
    cols = [*POSITION, *EXTRACT_FIELDS] if keep_position else EXTRACT_FIELDS
    return filter_nonempty(rows, "artist").select(*cols)


def _typed(extract: DataFrame) -> DataFrame:
    return extract.withColumns({
        "_user": strict_int("userId"), "_session": strict_int("sessionId"),
        "_item": strict_int("itemInSession"), "_length": strict_decimal("length", "decimal(18,5)"),
    })


@dataclass(frozen=True)
class Lookup:
    """A lookup table: its key, what it holds, and the columns its files are divided by."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    partition_key: tuple[str, ...]

    @property
    def clustering(self) -> tuple[str, ...]:
        return self.keys[len(self.partition_key):]


LOOKUPS = {
    "play_information": Lookup(("session_id", "item_in_session"), ("artist", "song", "length"), ("session_id", "item_in_session")),
    "user_plays": Lookup(
        ("user_id", "session_id", "item_in_session"), ("artist", "song", "firstname", "lastname"), ("user_id", "session_id")),
    "songs_played": Lookup(("song", "user_id"), ("firstname", "lastname"), ("song",)),
}


def usable_rows(extract: DataFrame, name: str) -> DataFrame:
    """The extract rows a lookup table can use: its key and values, typed, and the row's position."""
    typed = _typed(extract)
    for field in NEEDED_FIELDS[name]:
        typed = typed.where(F.col(TYPED[field]).isNotNull())
    renamed = {"user_id": "_user", "session_id": "_session", "item_in_session": "_item", "length": "_length",
               "firstname": "firstName", "lastname": "lastName"}
    lookup = LOOKUPS[name]
    return typed.select(*[F.col(renamed.get(c, c)).alias(c) for c in (*lookup.keys, *lookup.values)], *POSITION)


def _latest(extract: DataFrame, name: str) -> DataFrame:
    lookup = LOOKUPS[name]
    return last_per_key(usable_rows(extract, name), list(lookup.keys), list(POSITION), list(lookup.values))


def play_information(extract: DataFrame) -> DataFrame:
    """(session_id, item_in_session) -> artist, song, length; the latest row per key wins."""
    return _latest(extract, "play_information")


def user_plays(extract: DataFrame) -> DataFrame:
    """(user_id, session_id, item_in_session) -> artist, song, user's name; latest row wins."""
    return _latest(extract, "user_plays")


def songs_played(extract: DataFrame) -> DataFrame:
    """(song, user_id) -> user's name; repeat listens by one user collapse to one row."""
    return _latest(extract, "songs_played")


LOOKUP_ROW = (
    "table_name string, user_id int, session_id int, item_in_session int, song string, artist string, "
    "length decimal(18,5), firstname string, lastname string"
)


def all_lookups(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of several lookup tables together; ``table_name`` says whose a row is, and
    columns that its table lacks are null."""
    parts = []
    for name, table in tables.items():
        kinds = [c.split(" ", 1) for c in LOOKUP_ROW.split(", ")[1:]]
        parts.append(table.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds]))
    return reduce(DataFrame.unionByName, parts)


# Fields each lookup table needs, and the order in which a failing field is reported.
NEEDED_FIELDS = {
    "play_information": ("sessionId", "itemInSession", "length"),
    "user_plays": ("userId", "sessionId", "itemInSession"),
    "songs_played": ("userId",),
}
REASON_ORDER = ("userId", "sessionId", "itemInSession", "length")
TYPED = {"userId": "_user", "sessionId": "_session", "itemInSession": "_item", "length": "_length"}


def extract_rejects(extract: DataFrame) -> DataFrame:
    """One row per extract row and lookup table that skipped it, with the first failing field."""
    typed = _typed(extract)
    per_target = []
    for target, needed in NEEDED_FIELDS.items():
        reason = None
        for f in reversed([f for f in REASON_ORDER if f in needed]):
            reason = F.when(F.col(TYPED[f]).isNull(), F.lit(f)).otherwise(reason if reason is not None else F.lit(None))
        per_target.append(F.struct(F.lit(target).alias("target"), reason.alias("reason")))
    return (
        typed.select(*POSITION, F.explode(F.array(*per_target)).alias("_r"))
        .where(F.col("_r.reason").isNotNull())
        .select(*POSITION, "_r.target", "_r.reason")
    )


def extract_row_count(extract: DataFrame) -> DataFrame:
    """Data rows of the extract (a header line is never a row here)."""
    return extract.agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- lookups
# Each lookup takes its parameters as a one-row DataFrame, so a parameter derived from the
# data (the busiest session, say) is found by a distributed top-1 and never leaves Spark.


def busiest(table: DataFrame, keys: list[str]) -> DataFrame:
    """The key with the most rows; ties go to the smallest key values (binary order)."""
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), *[F.col(k).asc() for k in keys]).limit(1).select(*keys)


def lookup_session_item(play_info: DataFrame, params: DataFrame) -> DataFrame:
    """The one (artist, song, length) stored for a (session_id, item_in_session)."""
    return play_info.join(params, ["session_id", "item_in_session"], "left_semi").select(
        "session_id", "item_in_session", "artist", "song", "length"
    )


def lookup_user_session(plays: DataFrame, params: DataFrame) -> DataFrame:
    """Everything a user played in a session, in item order, with the user's name."""
    return (
        plays.join(params, ["user_id", "session_id"], "left_semi")
        .select("item_in_session", "artist", "song", "firstname", "lastname")
        .orderBy("item_in_session")
    )


def lookup_song_listeners(listeners: DataFrame, params: DataFrame) -> DataFrame:
    """Names of every listener of a song by ascending user id; equal names are not merged."""
    return (
        listeners.join(params, ["song"], "left_semi")
        .select("user_id", "firstname", "lastname")
        .orderBy("user_id")
    )


def busiest_session_item(play_info: DataFrame) -> DataFrame:
    """Parameters for the session lookup: busiest session, then its lowest item number."""
    session = busiest(play_info, ["session_id"])
    return play_info.join(session, "session_id", "left_semi").groupBy("session_id").agg(
        F.min("item_in_session").alias("item_in_session")
    )
