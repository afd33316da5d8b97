"""Songs that are played together, and what to recommend from that.

Songs are numbered in the order of their names, so pairs are counted as numbers and ties fall
in name order; names come back only for the few songs that are reported.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.merge import serial_id
from cadence.operators.relational import filter_plays
from cadence.functions.columns import trimmed_int
from cadence.session import shared_root

MOST_RELATED = 10
LEAST_SESSIONS = 2
# A task that counts pairs keeps nearly all of them in memory, about 100 bytes each.
PAIRS_OF_A_TASK = 500_000


def number_songs(plays: DataFrame) -> DataFrame:
    """Every (song, artist) of the plays with a number, ``id``, that grows with song, then artist."""
    shared_root(plays.sparkSession)
    return serial_id(plays.select("song", "artist").distinct(), ["song", "artist"])


def _named_plays(log: DataFrame) -> DataFrame:
    return filter_plays(log).where("song is not null and artist is not null")


def together(heard: DataFrame, block: int = 200) -> DataFrame:
    """How many sessions two songs share, for pairs that share two or more: ``id``, ``other`` (the
    greater number) and ``sessions``. ``heard`` has one row per ``session`` and song ``id``.

    A song of a single session shares no two with any other, so it makes no pairs. A session is
    cut into blocks of about ``block`` songs and each pair of blocks is a row of its own, so the
    pairs of a very long session are made by many tasks. The number of tasks follows the number
    of pairs: the planner would choose it by the size of the blocks, which is small."""
    shared_root(heard.sparkSession)
    often = heard.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= LEAST_SESSIONS).select("id")
    heard = heard.join(often, "id")
    sizes = heard.groupBy("session").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = heard.join(sizes, "session").withColumn("at", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    blocks = dealt.groupBy("session", "blocks", "at").agg(F.collect_list("id").alias("ids")).checkpoint()
    made = blocks.agg(F.sum(F.pow(F.size("ids"), F.lit(2)) * F.col("blocks") / 2)).first()[0] or 0
    left = blocks.select("session", F.col("at").alias("first"), F.col("ids").alias("some"), F.explode(F.expr("sequence(at, blocks - 1)")).alias("at"))
    pairs = left.join(blocks.select("session", "at", "ids"), ["session", "at"])
    pairs = pairs.repartition(ceil(made / PAIRS_OF_A_TASK) or 1, "session", "first", "at")
    pairs = pairs.select(F.col("first") == F.col("at"), F.explode("some").alias("a"), "ids").toDF("same", "a", "ids")
    pairs = pairs.select("same", "a", F.explode("ids").alias("b")).where("a < b or (a > b and not same)")
    counts = pairs.groupBy(F.least("a", "b").alias("id"), F.greatest("a", "b").alias("other")).agg(F.count(F.lit(1)).alias("sessions"))
    return counts.where(F.col("sessions") >= LEAST_SESSIONS)


def _first(rows: DataFrame, key: str, score: str, tie: str) -> DataFrame:
    """The ten rows of each key with the highest score, ranked from 1."""
    order = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(tie).asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST_RELATED)


def _related_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    heard = plays.where("sessionId is not null").select(F.col("sessionId").alias("session"), "song", "artist").distinct()
    pairs = together(heard.join(songs, ["song", "artist"]).select("session", "id"))
    both = pairs.select(F.stack(F.lit(2), "id", "other", "other", "id").alias("id", "other"), "sessions")
    return _first(both, "id", "sessions", "other")


def related_songs(log: DataFrame) -> DataFrame:
    """For each song the ten most often played in the same sessions, at least two of them."""
    plays = _named_plays(log)
    songs = number_songs(plays)
    others = songs.select(F.col("id").alias("other"), F.col("song").alias("related_song"), F.col("artist").alias("related_artist"))
    return _related_ids(plays, songs).join(songs, "id").join(others, "other").select(
        "song", "artist", "rank", "related_song", "related_artist", "sessions")


def listener_recommendations(log: DataFrame) -> DataFrame:
    """Ten songs for each listener that they have not played, by how many sessions these share
    with the songs they know, counted over each known song's ten related ones."""
    plays = _named_plays(log)
    songs = number_songs(plays)
    known = plays.select(trimmed_int("userId").alias("user_id"), "song", "artist").where("user_id is not null").distinct()
    known = known.join(songs, ["song", "artist"]).select("user_id", "id")
    offered = known.join(_related_ids(plays, songs), "id").groupBy("user_id", F.col("other").alias("id")).agg(F.sum("sessions").alias("score"))
    fresh = offered.join(known, ["user_id", "id"], "left_anti")
    return _first(fresh, "user_id", "score", "id").join(songs, "id").select("user_id", "rank", "song", "artist", "score")
