"""Streaming jobs over landing folders. Every job:

* keeps its progress in ``checkpoint``, so a restart neither loses nor repeats a file;
* sets no watermark, so rows that arrive days late still count;
* processes whatever has arrived and stops (``availableNow``), the shape of a scheduled
  incremental run; pass ``once=False`` to keep it running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import StructType

from cadence.functions.columns import (
    calendar_parts, epoch_nanos, event_time_millis, is_play, strict_decimal, strict_int,
)
from cadence.operators.relational import equal_rows_together, filter_known_users
from cadence.plans import serving, star
from cadence.schemas import LISTEN_LOG
from cadence.streaming import versions


def _run(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- refresh fact


def refresh_fact_stream(
    spark: SparkSession, log: DataFrame, records: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append the refresh-style fact rows of newly arrived log files to a Parquet folder.

    Each play is joined to the (static) catalog as the full reload joins it, so the sink
    holds exactly the full reload's fact once every file has arrived. The file sink's
    own log makes each file's rows appear once, even after a restart."""
    fact = star.fact_refresh(log, records)
    writer = fact.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), once)


def read_fact(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )


# ---------------------------------------------------------------- plays per hour


def plays_per_hour_stream(
    spark: SparkSession, log: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Plays per event hour; after every batch the full, updated table is published as a
    new version. The state holds one count per hour seen, so it stays small."""
    counts = (
        log.where(is_play())
        .groupBy(F.window(event_time_millis("ts"), "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, sink, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _run(writer, once)


HOURLY_SCHEMA = "window_start timestamp, plays bigint"


def read_plays_per_hour(spark: SparkSession, sink: str) -> DataFrame:
    return versions.latest(spark, sink, StructType.fromDDL(HOURLY_SCHEMA))


# ---------------------------------------------------------------- distinct events


def distinct_events_stream(
    spark: SparkSession, log: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Deliver log rows with repeated lines removed, appending one folder per batch.

    Repeated lines belong to one log file (the file name is part of the row). A log file may
    come in several batches, so each batch's log files are noted; where an earlier batch had
    one of them, its delivered rows are subtracted. Other batches are never read again. A
    replayed batch rewrites its own folder."""
    noted = StructType.fromDDL("log_file string")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        sp, files, rows = batch.sparkSession, f"{sink}/_files", equal_rows_together(batch).distinct()
        versions.write_version(batch.select("log_file").distinct(), files, batch_id)
        seen = versions.all_versions(sp, files, noted)
        now = seen.where(F.col("batch_id") == batch_id).select("log_file")
        again = seen.where(F.col("batch_id") < batch_id).join(now, "log_file", "left_semi").select("batch_id").distinct()
        earlier = [r["batch_id"] for r in again.collect()]
        if earlier:
            delivered = versions.all_versions(sp, sink, LISTEN_LOG).where(F.col("batch_id").isin(earlier)).select(batch.columns)
            rows = rows.subtract(delivered.join(now, "log_file", "left_semi").select(batch.columns))
        versions.write_version(rows, sink, batch_id)

    writer = log.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    return _run(writer, once)


def read_distinct_events(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(LISTEN_LOG).parquet(sink).select(*LISTEN_LOG.fieldNames())


# ---------------------------------------------------------------- users and time


USER_STATE = (
    "user_id bigint, first_name string, last_name string, gender string, level string, "
    "known boolean, first_order struct<arrived_at:timestamp,log_file:string,ts:bigint,itemInSession:bigint,"
    "firstName:string,lastName:string,gender:string,level:string>, "
    "last_order struct<arrived_at:timestamp,log_file:string,ts:bigint,itemInSession:bigint,level:string>"
)
TIME_NANOS = "start_time bigint, hour int, day int, week int, month int, year int, weekday int"


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def seed_users(known_users: DataFrame) -> DataFrame:
    """The users state before any batch: every known user, no play seen yet."""
    return known_users.select(
        "user_id", "first_name", "last_name", "gender", "level", F.lit(True).alias("known"),
        F.lit(None).cast(_schema(USER_STATE)["first_order"].dataType).alias("first_order"),
        F.lit(None).cast(_schema(USER_STATE)["last_order"].dataType).alias("last_order"),
    )


USER_DELTA = (
    "user_id bigint, b_first struct<arrived_at:timestamp,log_file:string,ts:bigint,itemInSession:bigint,"
    "firstName:string,lastName:string,gender:string,level:string>, "
    "b_last struct<arrived_at:timestamp,log_file:string,ts:bigint,itemInSession:bigint,level:string>"
)


def user_delta(plays: DataFrame) -> DataFrame:
    """Per user in a set of plays: order values and profile of the first play, and of the
    last play with its level. Deltas combine by min/max, in any order."""
    order = list(star.PLAY_ORDER)
    return plays.groupBy("user_id").agg(
        F.min(F.struct(*order, "firstName", "lastName", "gender", "level")).alias("b_first"),
        F.max(F.struct(*order, "level")).alias("b_last"),
    )


def combine_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("user_id").agg(F.min("b_first").alias("b_first"), F.max("b_last").alias("b_last"))


def merge_users(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold a users delta into the users state.

    Each user keeps the order values of the first and last play seen so far, so the
    merge is commutative: a late or replayed file can never replace a newer level, and
    a new user's profile is always that of its earliest play in load order."""
    j = state.join(delta, "user_id", "full")

    def least(a, b):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b))

    def greatest(a, b):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))

    first = least(F.col("first_order"), F.col("b_first"))
    last = greatest(F.col("last_order"), F.col("b_last"))
    known = F.coalesce(F.col("known"), F.lit(False))
    return j.select(
        "user_id",
        F.when(known, F.col("first_name")).otherwise(first["firstName"]).alias("first_name"),
        F.when(known, F.col("last_name")).otherwise(first["lastName"]).alias("last_name"),
        F.when(known, F.col("gender")).otherwise(first["gender"]).alias("gender"),
        F.when(last.isNotNull(), last["level"]).otherwise(F.col("level")).alias("level"),
        known.alias("known"), first.alias("first_order"), last.alias("last_order"),
    )


def _users_now(spark: SparkSession, users_root: str, known_users: DataFrame, upto: int | None = None) -> DataFrame:
    """The users table as of batch ``upto``: the newest compacted base (or the known users)
    with the deltas written after it folded in. Only bases older than ``upto`` are used, so a
    replayed compaction never reads the base that it overwrites."""
    state_schema, delta_schema = _schema(USER_STATE), _schema(USER_DELTA)
    bases = versions.all_versions(spark, f"{users_root}/bases", state_schema)
    base_ids = [] if bases is None else [i for i in versions.version_ids(bases) if upto is None or i < upto]
    base_id = base_ids[-1] if base_ids else -1
    if base_ids:
        state = bases.where(F.col("batch_id") == F.lit(base_id)).drop("batch_id")
    else:
        state = seed_users(known_users)
    runs = versions.all_versions(spark, f"{users_root}/runs", delta_schema)
    if runs is None:
        return state
    keep = F.col("batch_id") > F.lit(base_id)
    if upto is not None:
        keep = keep & (F.col("batch_id") <= F.lit(upto))
    return merge_users(state, combine_deltas(runs.where(keep).drop("batch_id")))


def dimension_stream(
    spark: SparkSession, log: DataFrame, known_users: DataFrame, users_root: str, time_root: str,
    checkpoint: str, once: bool = True, compact_every: int = 8,
) -> StreamingQuery:
    """Fold each batch of newly arrived log files into the users table and insert the
    play times whose (epoch-nanosecond) key is new into the time table.

    A batch writes only its per-user delta (``<users_root>/runs``); every
    ``compact_every`` batches the deltas are folded into a new full table
    (``<users_root>/bases``), so a batch costs in proportion to its own plays."""
    plays = filter_known_users(log, "bigint")
    time_schema = _schema(TIME_NANOS + ", batch_id bigint, event_date date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch = batch.select("user_id", "ts", *star.PLAY_ORDER[:2], "itemInSession", "firstName", "lastName", "gender", "level").persist()
        versions.write_version(user_delta(batch), f"{users_root}/runs", batch_id)
        if (batch_id + 1) % compact_every == 0:
            versions.write_version(_users_now(sp, users_root, known_users, batch_id), f"{users_root}/bases", batch_id)
            versions.expire(sp, users_root, batch_id)

        times = batch.select("ts").distinct().select(
            epoch_nanos("ts").alias("start_time"), *calendar_parts(event_time_millis("ts"), "monday0"),
            F.to_date(event_time_millis("ts")).alias("event_date"),
        )
        # Time rows are stored by day, so new keys are compared only with the days this
        # batch touches (a handful of dates), never with the whole table.
        days = [r[0] for r in times.select("event_date").distinct().collect()]
        try:
            existing = sp.read.schema(time_schema).parquet(time_root).where(
                (F.col("batch_id") < F.lit(batch_id)) & F.col("event_date").isin(days)
            )
            times = times.join(existing.select("start_time"), "start_time", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        times.write.mode("overwrite").partitionBy("event_date").parquet(f"{time_root}/batch_id={batch_id}")
        batch.unpersist()

    writer = plays.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, once)


def read_time(spark: SparkSession, time_root: str) -> DataFrame:
    return spark.read.schema(_schema(TIME_NANOS + ", batch_id bigint, event_date date")).parquet(time_root).select(
        *[f.name for f in _schema(TIME_NANOS).fields]
    )


def read_users(spark: SparkSession, users_root: str, known_users: DataFrame) -> DataFrame:
    return _users_now(spark, users_root, known_users).select("user_id", "first_name", "last_name", "gender", "level")


# ---------------------------------------------------------------- serving upsert


PLAY_STATE = (
    "session_id int, item_in_session int, artist string, song string, length decimal(18,5), "
    "csv_file string, line_no bigint"
)


def serving_stream(
    spark: SparkSession, rows: DataFrame, table_root: str, checkpoint: str, once: bool = True,
    compact_every: int = 8,
) -> StreamingQuery:
    """Merge each batch of CSV event rows into the (session, item) lookup table.

    Rows keep their position (file, line), so the row written last wins in whichever
    batch it arrives. A batch writes only its own latest row per key (a delta under
    ``<table_root>/runs``); every ``compact_every`` batches the newest base and the deltas
    since are merged into a new base under ``<table_root>/bases``. A batch therefore costs
    in proportion to its own rows, and readers merge one base with a few deltas."""
    schema = _schema(PLAY_STATE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        delta = _latest_per_key(_with_position(serving.event_extract(batch, keep_position=True)))
        versions.write_version(delta, f"{table_root}/runs", batch_id)
        if (batch_id + 1) % compact_every == 0:
            versions.write_version(_merged(sp, table_root, schema, batch_id), f"{table_root}/bases", batch_id)
            versions.expire(sp, table_root, batch_id)

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, once)


def _latest_per_key(df: DataFrame) -> DataFrame:
    return df.groupBy("session_id", "item_in_session").agg(
        F.max(F.struct("csv_file", "line_no", "artist", "song", "length")).alias("_r")
    ).select("session_id", "item_in_session", "_r.artist", "_r.song", "_r.length", "_r.csv_file", "_r.line_no")


def _merged(spark: SparkSession, table_root: str, schema, upto: int | None = None) -> DataFrame | None:
    """The newest base (older than ``upto``, which a replay overwrites) merged with the deltas after it."""
    base_ids, base = [], None
    bases = versions.all_versions(spark, f"{table_root}/bases", schema)
    if bases is not None:
        base_ids = [i for i in versions.version_ids(bases) if upto is None or i < upto]
    base_id = base_ids[-1] if base_ids else -1
    if base_ids:
        base = bases.where(F.col("batch_id") == F.lit(base_id)).drop("batch_id")
    runs = versions.all_versions(spark, f"{table_root}/runs", schema)
    parts = [] if base is None else [base]
    if runs is not None:
        keep = F.col("batch_id") > F.lit(base_id)
        if upto is not None:
            keep = keep & (F.col("batch_id") <= F.lit(upto))
        parts.append(runs.where(keep).drop("batch_id"))
    if not parts:
        return None
    union = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest_per_key(union)


def _with_position(extract: DataFrame) -> DataFrame:
    """play_information rows with the position of the row that produced them."""
    typed = extract.select(
        strict_int("sessionId").alias("session_id"), strict_int("itemInSession").alias("item_in_session"),
        "artist", "song", strict_decimal("length", "decimal(18,5)").alias("length"), "csv_file", "line_no",
    )
    return typed.where(
        F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull() & F.col("length").isNotNull()
    )


def read_serving(spark: SparkSession, table_root: str) -> DataFrame:
    state = _merged(spark, table_root, _schema(PLAY_STATE))
    return state.select("session_id", "item_in_session", "artist", "song", "length")
