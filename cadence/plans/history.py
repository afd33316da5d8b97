"""Every past profile of each listener, and each play tied to the one that held at the time.

One listener can hold a large share of all plays, so nothing here sorts a listener's plays in
one task: they are compared day by day, and only one row a day is carried from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import event_time_millis
from cadence.operators.relational import filter_known_users

DAY_MS = 86_400_000
PROFILE = ("level", "firstName", "lastName", "gender")


def profile_moments(log: DataFrame) -> DataFrame:
    """Each moment (``user_id``, ``ts``) of play with the listener's ``profile`` at it and
    ``since``, the moment from which that profile has held.

    Of several profiles at one moment the greatest counts, field by field, nulls lowest."""
    plays = filter_known_users(log, "bigint")
    day = F.floor(F.col("ts") / DAY_MS).alias("day")
    moments = plays.groupBy("user_id", day, "ts").agg(F.max(F.struct(*PROFILE)).alias("profile"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    days = Window.partitionBy("user_id").orderBy("day")
    last = moments.groupBy("user_id", "day").agg(F.max_by("profile", "ts").alias("last"))
    carried = last.select("user_id", "day", F.lag(F.struct("last")).over(days).alias("before"))
    moments = moments.withColumn("previous", F.lag(F.struct(F.col("profile").alias("last"))).over(in_day)).join(carried, ["user_id", "day"])
    previous = F.coalesce("previous", "before")
    changed = previous.isNull() | ~F.col("profile").eqNullSafe(previous["last"])
    moments = moments.select("user_id", "day", "ts", "profile", F.when(changed, F.col("ts")).alias("start"))
    starts = moments.groupBy("user_id", "day").agg(F.max("start").alias("start"))
    carried = starts.select("user_id", "day", F.max("start").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    since = F.coalesce(F.max("start").over(in_day), F.col("before"))
    return moments.join(carried, ["user_id", "day"]).select("user_id", "ts", "profile", since.alias("since"))


def listener_versions(moments: DataFrame) -> DataFrame:
    """The users dimension with one row per version: when it began and, but for the last, ended."""
    order = Window.partitionBy("user_id").orderBy("since")
    return moments.where(F.col("ts") == F.col("since")).select(
        "user_id", F.row_number().over(order).alias("version"), F.col("profile.level").alias("level"),
        F.col("profile.firstName").alias("first_name"), F.col("profile.lastName").alias("last_name"), F.col("profile.gender").alias("gender"),
        event_time_millis("since").alias("valid_from"), event_time_millis(F.lead("since").over(order)).alias("valid_to"))


def plays_with_versions(log: DataFrame, moments: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per play, repeated lines included, with the listener's version that held then."""
    plays = filter_known_users(log, "bigint").select("user_id", "ts", F.col("sessionId").alias("session_id"), "song", "artist")
    dated = plays.join(moments.select("user_id", "ts", event_time_millis("since").alias("valid_from")), ["user_id", "ts"])
    return dated.join(versions, ["user_id", "valid_from"]).select(
        "user_id", event_time_millis("ts").alias("start_time"), "session_id", "song", "artist",
        "version", "level", "first_name", "last_name", "gender", "valid_from", "valid_to")
