"""Projections, filters, song-matching joins, aggregations, ordering and unions.

All joins are equi-joins with exact text comparison, so a NULL key never matches. None
forces a physical strategy: the adaptive planner broadcasts a side only after measuring
it, and splits partitions that a popular song or title makes too large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import is_play, trimmed_int, truncate_toward_zero

# ---------------------------------------------------------------- projections and filters


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def project_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep columns by zero-based position and give them new names."""
    return df.select(*[df[df.columns[i]] for i in positions]).toDF(*names)


def filter_plays(events: DataFrame) -> DataFrame:
    """Song plays only: page exactly 'NextSong' (so 'nextsong' is not a play)."""
    return events.where(is_play())


def filter_known_users(events: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Plays by identified listeners: the trimmed user id is an integer, added as ``user_id``."""
    with_id = filter_plays(events).withColumn("user_id", trimmed_int("userId", id_type))
    return with_id.where(F.col("user_id").isNotNull())


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text column is not the empty string (no trimming; NULL is dropped too)."""
    return df.where(F.col(column) != F.lit(""))


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Conjunction of equalities with bound values."""
    cond: Column | None = None
    for name, value in values.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


# ---------------------------------------------------------------- song-matching joins
# plays carry log columns (song, artist, length); the catalog carries song_records columns.


def join_by_title(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join on title alone, against undeduplicated catalog records.

    A title shared by several records multiplies the play; that fan-out is the rule."""
    cat = catalog.select(F.col("title").alias("_title"), "song_id", "artist_id")
    return plays.join(cat, plays["song"] == cat["_title"], "inner").drop("_title")


def join_artist_name(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Inner join of plays to an artists table on artist name, adding ``artist_id``.

    One output row per matching artists row (an artist with two spellings doubles)."""
    a = artists.select(F.col("name").alias("_name"), "artist_id")
    return plays.join(a, plays["artist"] == a["_name"], "inner").drop("_name")


def join_artist_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join of artist-matched plays to songs on (artist_id, title), adding ``song_id``."""
    s = songs.select("artist_id", F.col("title").alias("_title"), "song_id")
    return plays.join(s, (plays["artist_id"] == s["artist_id"]) & (plays["song"] == s["_title"]), "inner").drop(
        s["artist_id"]
    ).drop("_title")


def join_time(fact: DataFrame, time: DataFrame, key: str = "start_time") -> DataFrame:
    """Inner join of fact rows to the time dimension on its key, adding year and month."""
    return fact.join(time.select(key, "year", "month"), key, "inner")


def whole_seconds(c: str | Column) -> Column:
    return truncate_toward_zero(c, "decimal(18,0)")


def join_catalog_left(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join on title, artist name and whole seconds of duration (each cut toward zero).

    Every match gives a row; a play with no match gives one row with NULL ids."""
    cat = catalog.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
        whole_seconds("duration").alias("_secs"), "song_id", "artist_id",
    )
    cond = (
        (plays["song"] == cat["_title"]) & (plays["artist"] == cat["_name"])
        & (whole_seconds(plays["length"]) == cat["_secs"])
    )
    return plays.join(cat, cond, "left").drop("_title", "_name", "_secs")


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The songs-artists join reduced to one (song_id, artist_id) per exact
    (title, artist name, duration) triple: the lowest pair wins."""
    joined = songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "name"), "artist_id"
    )
    return joined.groupBy("title", "name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_ids")
    )


def find_song(songs: DataFrame, artists: DataFrame, title: str, name: str, duration: float) -> DataFrame:
    """The (song_id, artist_id) pairs for one exact (title, artist name, duration) triple."""
    joined = songs.join(artists.select("artist_id", "name"), "artist_id")
    return filter_equals(joined, title=title, name=name, duration=duration).select("song_id", "artist_id")


def lookup_first_match(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Exactly one row per play: the lowest matching (song_id, artist_id), or NULL ids.

    The catalog side is reduced to one row per triple before the join, so the join can
    never multiply a play."""
    lookup = song_lookup(songs, artists)
    cond = (
        (plays["song"] == lookup["title"]) & (plays["artist"] == lookup["name"])
        & (plays["length"] == lookup["duration"])
    )
    return plays.join(lookup, cond, "left").select(
        *[plays[c] for c in plays.columns],
        F.col("_ids.song_id").alias("song_id"), F.col("_ids.artist_id").alias("artist_id"),
    )


# ---------------------------------------------------------------- aggregations


PARTS_OF_A_SPLIT = 16


def equal_rows_together(df: DataFrame) -> DataFrame:
    """The same rows, with equal ones in one partition, for grouping on all columns.

    Grouping wide rows where they are read keeps nearly all rows of a file split in memory,
    since few are equal. Here each split is dealt out to ``PARTS_OF_A_SPLIT`` partitions or
    more, as long as Spark writes each partition's rows straight to a file of its own. For more
    partitions than that, a task would first hold all rows of its split in memory to sort them."""
    # Floating-point columns are left out: grouping rewrites them (-0.0 equals 0.0), and would
    # then not see that its rows are together already.
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), PARTS_OF_A_SPLIT * df.rdd.getNumPartitions())
    unsorted = int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(min(n, unsorted), *[c for c, kind in df.dtypes if kind not in ("double", "float")])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all projected columns (not on a key); NULLs equal each other."""
    return (df.select(*cols) if cols else df).distinct()


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def plays_per_user(fact: DataFrame) -> DataFrame:
    """Fact rows per user; NULL users form one group."""
    return fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))


def average_plays_per_user(fact: DataFrame) -> DataFrame:
    """Mean of plays per user, rounded half up to two places."""
    return plays_per_user(fact).agg(F.round(F.avg("plays"), 2).cast("double").alias("average_song_plays"))


# ---------------------------------------------------------------- ordering, limits, unions


def order_by_clustering(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in ascending clustering-key order (a sorted layout does not order a read)."""
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
