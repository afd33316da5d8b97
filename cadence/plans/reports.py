"""Listening reports over the event log: what is played, when, by whom, and how well the
catalog covers it.

"Identical rows count once" means exact copies of a log line (a file written twice) are
removed by comparing every column before counting. The reports are grouped aggregations
that combine partially before their shuffle, and the one ordered history (level changes)
windows per listener and hour, so a very active listener or a very popular song does not
concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import event_time_millis, is_play, trimmed_int, truncate_toward_zero
from cadence.operators.relational import equal_rows_together, filter_known_users, filter_plays, lookup_first_match, song_lookup
from cadence.plans.star import artists_distinct, artists_first, catalog_pairs, songs_distinct, songs_first


def distinct_plays(log: DataFrame) -> DataFrame:
    """Song plays with exact duplicate log lines removed (all columns compared)."""
    return equal_rows_together(filter_plays(log)).distinct()


def known_user_plays(log: DataFrame) -> DataFrame:
    """Plays by identified listeners, repeats kept, with the trimmed integer user id."""
    return filter_known_users(log, "bigint").select(
        "user_id", "sessionId", "itemInSession", "ts", "song", "artist", "length", "level"
    )


def top_songs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played (song, artist) pairs; ties by song then artist, binary order."""
    counts = distinct_plays(log).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc()))
    return top.select(rank.cast("int").alias("rank"), "song", "artist", "plays")


def daily_active_listeners(log: DataFrame) -> DataFrame:
    """Per UTC day with plays: plays and distinct identified listeners."""
    plays = distinct_plays(log)
    return plays.groupBy(F.to_date(event_time_millis("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(trimmed_int("userId")).alias("listeners")
    )


def plays_by_hour_and_level(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day and subscription level."""
    return distinct_plays(log).groupBy(F.hour(event_time_millis("ts")).alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def artist_play_counts(log: DataFrame) -> DataFrame:
    """Plays and distinct identified listeners per artist name as played."""
    return distinct_plays(log).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(trimmed_int("userId")).alias("listeners")
    )


def session_summary(log: DataFrame) -> DataFrame:
    """One row per session: listener, events, plays, distinct songs and time span."""
    rows = equal_rows_together(log.where(F.col("sessionId").isNotNull())).distinct()
    play = is_play()
    return rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(trimmed_int("userId")).alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.countDistinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"),
        event_time_millis(F.min("ts")).alias("first_ts"),
        event_time_millis(F.max("ts")).alias("last_ts"),
    )


def level_changes(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each play whose level differs from the same listener's previous play.

    A per-listener window would put a very active listener in one task, so plays are
    windowed per (listener, time bucket) and the first play of a bucket is compared
    with the last level of the listener's previous non-empty bucket, found from a small
    per-bucket aggregate."""
    order = [F.col(c).asc_nulls_first() for c in ("ts", "sessionId", "itemInSession")]
    plays = (
        filter_known_users(equal_rows_together(log).distinct(), "bigint")
        .select("user_id", "ts", "sessionId", "itemInSession", "level")
        .withColumn("_bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    )
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy(*order)
    numbered = plays.withColumns({"_prev": F.lag("level").over(in_bucket), "_rn": F.row_number().over(in_bucket)})
    last_level = plays.groupBy("user_id", "_bucket").agg(
        F.max(F.struct("ts", "sessionId", "itemInSession", "level")).alias("_last")
    )
    carried = last_level.select(
        "user_id", "_bucket",
        F.lag("_last.level").over(Window.partitionBy("user_id").orderBy("_bucket")).alias("_carried"),
    )
    firsts = numbered.where(F.col("_rn") == 1).join(carried, ["user_id", "_bucket"], "left").select(
        "user_id", "ts", "level", F.col("_carried").alias("_prev")
    )
    rest = numbered.where(F.col("_rn") > 1).select("user_id", "ts", "level", "_prev")
    both = firsts.unionByName(rest)
    return both.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level"))).select(
        "user_id", event_time_millis("ts").alias("changed_at"), F.col("_prev").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def unmatched_plays(log: DataFrame, records: DataFrame) -> DataFrame:
    """(song, artist) pairs of plays with no catalog record equal in title, artist name
    and duration: plays and distinct user ids as given.

    Plays are first reduced to one row per (song, artist, length, user) with a count, so
    the anti-join moves counts rather than every play."""
    per_user = distinct_plays(log).groupBy("song", "artist", "length", "userId").agg(F.count(F.lit(1)).alias("_n"))
    catalog = records.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct()
    missing = per_user.join(catalog, ["song", "artist", "length"], "left_anti")
    return missing.groupBy("song", "artist").agg(
        F.sum("_n").cast("bigint").alias("plays"), F.countDistinct("userId").alias("listeners")
    )


def table_preview(log: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` plays in time order (a distributed top-k, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in ("ts", "sessionId", "itemInSession", "log_file")]
    return filter_plays(log).orderBy(*order).limit(n).select(
        "ts", "sessionId", "itemInSession", "userId", "song", "artist", "length"
    )


def plays_per_user_from_plays(log: DataFrame) -> DataFrame:
    """Plays per listener of the row-wise fact.

    That fact has exactly one row per play and its user id is the trimmed integer id of
    the play, so its per-user counts are the per-user counts of the plays themselves:
    the catalog join that fills song ids cannot change them and is left out."""
    return filter_plays(log).groupBy(trimmed_int("userId", "int").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays")
    )


# ---------------------------------------------------------------- matching rules compared


def _rule_counts(keys: DataFrame, fanout: DataFrame, on: list[str], keep_unmatched: bool) -> DataFrame:
    """plays, matched plays and fact rows of a rule, from plays counted per match key and
    catalog rows counted per match key."""
    joined = keys.join(fanout, on, "left")
    n = F.coalesce(F.col("_fanout"), F.lit(0))
    rows = F.greatest(n, F.lit(1)) if keep_unmatched else n
    return joined.agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.sum(F.when(n > 0, F.col("_plays")).otherwise(F.lit(0))).cast("bigint").alias("matched_plays"),
        F.sum(F.col("_plays") * rows).cast("bigint").alias("fact_rows"),
    )


def _catalog_keys(records: DataFrame) -> dict[str, DataFrame]:
    """Per song-matching rule: its match keys, named as plays name them, and how many catalog
    rows (``_fanout``) a play with that key finds."""
    cnt = F.count(F.lit(1)).alias("_fanout")
    title, name = F.col("title").alias("song"), F.col("artist_name").alias("artist")
    return {
        "lake": catalog_pairs(songs_distinct(records), artists_distinct(records)).groupBy(
            title, F.col("name").alias("artist")).agg(cnt),
        "warehouse": records.groupBy(title).agg(cnt),
        "refresh": records.groupBy(title, name, truncate_toward_zero("duration").alias("secs")).agg(cnt),
        "upsert": song_lookup(songs_first(records), artists_first(records)).select(
            title, F.col("name").alias("artist"), F.col("duration").alias("length"), F.lit(1).alias("_fanout")),
    }


def _plays_per_key(log: DataFrame) -> DataFrame:
    """Plays counted once per artist, song and length."""
    per_key = filter_plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_plays"))
    return per_key.withColumn("secs", truncate_toward_zero("length"))


def match_rate_by_rule(log: DataFrame, records: DataFrame) -> DataFrame:
    """For each song-matching rule: plays, plays given a song id, and fact rows produced.

    Plays are counted once per (song, artist, length) and the catalog once per match key
    of each rule; joining the two counts gives every figure without building the fan-out
    rows, and the plays are read and shuffled once for all four rules."""
    per_key = _plays_per_key(log)
    out = None
    for rule, keys in _catalog_keys(records).items():
        on = [c for c in keys.columns if c != "_fanout"]
        plays = per_key.groupBy(*on).agg(F.sum("_plays").alias("_plays"))
        counts = _rule_counts(plays, keys, on, keep_unmatched=rule in ("refresh", "upsert"))
        counts = counts.select(F.lit(rule).alias("rule"), "plays", "matched_plays", "fact_rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def catalog_coverage_by_artist(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per artist as played: plays, and the share of them that each song-matching rule finds
    in the catalog. Plays without an artist form one row.

    The joins see one row per artist, song and length, and each catalog key once, so they
    never multiply rows."""
    matched = _plays_per_key(log)
    rules = _catalog_keys(records)
    for rule, keys in rules.items():
        on = [c for c in keys.columns if c != "_fanout"]
        matched = matched.join(keys.withColumnRenamed("_fanout", rule), on, "left")
    found = [F.sum(F.when(F.col(rule).isNotNull(), F.col("_plays")).otherwise(0)).alias(rule) for rule in rules]
    per_artist = matched.groupBy("artist").agg(F.sum("_plays").alias("plays"), *found)
    return per_artist.select("artist", "plays", *[(F.col(rule) / F.col("plays")).alias(rule) for rule in rules])


def star_play_report(log: DataFrame, records: DataFrame) -> DataFrame:
    """Plays and distinct listeners in total, per month, per artist and per song of a month.

    Songs are matched as in the row-wise fact; plays without a match have null ids. ``grain``
    tells a null id from a subtotal. Plays are counted per listener before the subtotals, so
    a busy listener or month is no hot spot."""
    songs, artists = songs_first(records), artists_first(records)
    plays = lookup_first_match(filter_plays(log), songs, artists).select(
        F.trunc(event_time_millis("ts"), "month").alias("_month"), "artist_id", "song_id",
        trimmed_int("userId", "int").alias("user_id"))
    per_user = plays.groupBy("_month", "artist_id", "song_id", "user_id").agg(F.count(F.lit(1)).alias("_plays"))
    totals = per_user.rollup("_month", "artist_id", "song_id").agg(
        F.grouping_id().alias("_level"), F.sum("_plays").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    grain = F.when(F.col("_level") == 7, "all").when(F.col("_level") == 3, "month").when(
        F.col("_level") == 1, "artist").otherwise("song")
    names = artists.select("artist_id", F.col("name").alias("artist_name"))
    return totals.join(names, "artist_id", "left").join(songs.select("song_id", "title"), "song_id", "left").select(
        grain.alias("grain"), F.year("_month").alias("year"), F.month("_month").alias("month"),
        "artist_id", "song_id", "artist_name", "title", "plays", "listeners")


# ---------------------------------------------------------------- estimates over the whole log


def approx_listeners_per_song(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct identified listeners per (song, artist), by sketches that merge
    partially on the map side. A sketch is exact for few listeners and grows with them."""
    plays = filter_known_users(log, "bigint")
    return plays.groupBy("song", "artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("listeners")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_session_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of plays per (session, level), per level."""
    per_session = filter_plays(log).where(F.col("sessionId").isNotNull()).groupBy("sessionId", "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    qs = per_session.groupBy("level").agg(
        F.percentile_approx("n", list(QUANTILES), accuracy).alias("_values")
    )
    return qs.select(
        "level",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_values").alias("plays")
        )).alias("_z"),
    ).select("level", F.col("_z.q").cast("double").alias("q"), F.col("_z.plays").cast("bigint").alias("plays"))


def approx_top_songs(log: DataFrame, share: float = 0.005) -> DataFrame:
    """Heavy hitters: every (song, artist) with at least ``share`` of all plays.

    Counts are exact partial aggregations. The threshold needs the total number of plays,
    a single number computed first; no task ever holds all the groups."""
    plays = filter_plays(log)
    total = plays.count()
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counts.where(F.col("plays") >= F.lit(share * total)).select(
        "song", "artist", F.col("plays").cast("double").alias("plays")
    )


def listener_retention(log: DataFrame) -> DataFrame:
    """Per calendar week (Monday start, UTC): identified listeners who played music, how
    many of them play again the following week, and that share.

    Built from distinct (listener, week) pairs joined to the same pairs a week later, so
    the join moves one row per listener and week, however active the listener is. The last
    week has no following week in the log, so its two follow-up columns are null."""
    active = filter_known_users(log, "bigint").select(
        "user_id", F.to_date(F.date_trunc("week", event_time_millis("ts"))).alias("week_start")
    ).distinct()
    next_week = active.select("user_id", F.date_sub("week_start", 7).alias("week_start"), F.lit(1).alias("_back"))
    joined = active.join(next_week, ["user_id", "week_start"], "left")
    weeks = joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_listeners"), F.count("_back").alias("retained_next_week")
    )
    followed = F.col("week_start") < F.max("week_start").over(Window.partitionBy())  # one row per week
    return weeks.select(
        "week_start", "active_listeners", F.when(followed, F.col("retained_next_week")).alias("retained_next_week"),
        F.when(followed, F.col("retained_next_week") / F.col("active_listeners")).alias("retention"),
    )


def session_gaps(log: DataFrame) -> DataFrame:
    """Per identified listener: sessions, and the distribution of idle time between them.

    A session lasts from its first to its last event. Idle time runs from the latest end of
    the listener's earlier sessions to the next start, and is 0 where sessions overlap. The
    log is reduced to one row per session before any listener's rows meet."""
    user = trimmed_int("userId", "bigint")
    sessions = log.where(F.col("sessionId").isNotNull()).select(user.alias("user_id"), "sessionId", "ts").where(
        "user_id is not null"
    ).groupBy("user_id", "sessionId").agg(F.min("ts").alias("start"), F.max("ts").alias("stop"))
    # Of sessions that start together the longest counts first; all others then have no idle time.
    order = Window.partitionBy("user_id").orderBy("start", F.desc("stop"), "sessionId")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    idle = sessions.withColumn("idle", F.greatest(F.col("start") - before, F.when(before.isNotNull(), 0)))
    ranked = idle.withColumn("place", F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("idle").asc_nulls_last())))
    ranked = ranked.withColumn("n", F.count("idle").over(Window.partitionBy("user_id")))
    return ranked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("idle").alias("min_idle_ms"),
        F.max(F.when(F.expr("place = (n + 1) div 2"), F.col("idle"))).alias("median_idle_ms"),
        F.max(F.when(F.expr("place = (9 * n + 9) div 10"), F.col("idle"))).alias("p90_idle_ms"),
        F.max("idle").alias("max_idle_ms"), F.avg("idle").alias("mean_idle_ms"),
    )
