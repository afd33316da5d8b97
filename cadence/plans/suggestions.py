"""Catalog songs that the log probably means where it names a song the catalog lacks.

Names are close if at most two characters in title and artist together must be inserted,
deleted or replaced. Comparing every name with every record would grow with the product of
both, so records are found by pieces of their names. Two edits leave one of three pieces of a
text as it was, and one edit leaves one of two; the edits either all fall on one name, so the
other must be equal, or one falls on each. Whatever is close shares such a piece at nearly the
same place, and only names that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.relational import filter_plays

MOST_EDITS = 2


def plain_name(c: str) -> Column:
    """A name in lower case, with single spaces between words and none around them."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"(?U)\s+", " ")))


def _pieces(c: str, edits: int) -> Column:
    """The text cut into ``edits + 1`` even pieces, each with its number and the text's length."""
    return F.expr(f"""transform(sequence(0, {edits}), i -> struct(char_length({c}) AS length, i AS piece,
        substring({c}, int(i * char_length({c}) div {edits + 1}) + 1,
                  int((i + 1) * char_length({c}) div {edits + 1} - i * char_length({c}) div {edits + 1})) AS text))""")


def _probes(c: str, edits: int) -> Column:
    """Where a text within ``edits`` of this one, for each length it can have, may hold its
    pieces: piece ``i`` moves by at most ``i`` places seen from the front, and by at most
    ``edits - i`` seen from the back, if it is the first that is unchanged."""
    return F.expr(f"""flatten(transform(
        sequence(greatest(char_length({c}) - {edits}, 0), char_length({c}) + {edits}), n -> flatten(transform(
            sequence(0, {edits}), i -> transform(
                sequence(greatest(-i, char_length({c}) - n - {edits} + i), least(i, char_length({c}) - n + {edits} - i)),
                move -> struct(n AS length, i AS piece,
                    substring({c}, int(i * n div {edits + 1}) + 1 + move,
                              int((i + 1) * n div {edits + 1} - i * n div {edits + 1})) AS text))))))""")


def _keys(names: DataFrame, cut) -> DataFrame:
    """One row per name and key under which it may be found, with ``cut`` giving the pieces."""
    song, artist = F.col("_song"), F.col("_artist")
    keyed = names.withColumns({"_s2": cut("_song", 2), "_a2": cut("_artist", 2), "_s1": cut("_song", 1), "_a1": cut("_artist", 1)})
    keys = F.concat(
        F.transform("_s2", lambda p: F.xxhash64(F.lit("song"), p, artist)),
        F.transform("_a2", lambda p: F.xxhash64(F.lit("artist"), p, song)),
        F.flatten(F.transform("_s1", lambda p: F.transform("_a1", lambda q: F.xxhash64(F.lit("both"), p, q)))))
    return keyed.select("_song", "_artist", F.explode(F.array_distinct(keys)).alias("_key"))


def catalog_name_suggestions(log: DataFrame, records: DataFrame) -> DataFrame:
    """For each (song, artist) as played that no record is named exactly like, the song ids with
    the closest names: all at the smallest distance, if that is at most 2. ``plays`` counts the
    pair's plays, repeated log lines once."""
    named = filter_plays(log).where("song is not null and artist is not null").distinct()
    pairs = named.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    exact = records.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    pairs = pairs.join(exact, ["song", "artist"], "left_anti").withColumns({"_song": plain_name("song"), "_artist": plain_name("artist")})
    catalog = records.select("song_id", plain_name("title").alias("_song"), plain_name("artist_name").alias("_artist")).distinct()

    wanted = _keys(pairs.select("_song", "_artist").distinct(), _probes)
    offered = _keys(catalog.select("_song", "_artist").distinct(), _pieces).select(
        "_key", F.col("_song").alias("_title"), F.col("_artist").alias("_name"))
    distance = F.levenshtein("_song", "_title") + F.levenshtein("_artist", "_name")
    near = wanted.join(offered, "_key").withColumn("distance", distance).where(F.col("distance") <= MOST_EDITS)
    near = near.select("_song", "_artist", "_title", "_name", "distance").distinct()
    best = near.groupBy("_song", "_artist").agg(F.min("distance").alias("distance"))
    near = near.join(best, ["_song", "_artist", "distance"])
    found = near.join(catalog.select("song_id", F.col("_song").alias("_title"), F.col("_artist").alias("_name")), ["_title", "_name"])
    return pairs.join(found.select("_song", "_artist", "song_id", "distance").distinct(), ["_song", "_artist"]).select(
        "song", "artist", "song_id", "distance", "plays")
