"""Daily, weekly and monthly active listeners from one small sketch per day.

A sketch estimates how many distinct listeners it has seen, and sketches of several days merge
into one of all of them. Any range of days is thus answered without the log, and a late file
only changes the sketches of its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.columns import event_time_millis
from cadence.operators.relational import filter_known_users
from cadence.streaming import versions

DAY = T.StructType([T.StructField("day", T.DateType()), T.StructField("sketch", T.BinaryType())])
# 2^14 registers: a standard error of 0.8%, in at most 16 KB a day.
REGISTERS = 14
RANGES = {"daily": 1, "weekly": 7, "monthly": 30}


def day_sketches(log: DataFrame) -> DataFrame:
    """One sketch of the listeners of each UTC day."""
    plays = filter_known_users(log, "bigint").select(F.to_date(event_time_millis("ts")).alias("day"), "user_id")
    return plays.groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(REGISTERS)).alias("sketch"))


def merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def listeners_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """About how many distinct listeners played from ``first`` to ``last``, both included."""
    days = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("listeners"))


def rolling(sketches: DataFrame) -> DataFrame:
    """For each day with plays, listeners of the 1, 7 and 30 days that end with it.

    Every day's sketch is handed on to the days whose ranges hold it."""
    handed = sketches.select("day", "sketch", F.explode(F.expr(f"sequence(0, {max(RANGES.values()) - 1})")).alias("age"))
    handed = handed.select(F.date_add("day", F.col("age")).alias("day"), "sketch", "age").join(sketches.select("day"), "day", "left_semi")
    return handed.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))).cast("double").alias(name)
        for name, days in RANGES.items()])


def active_listeners_stream(
    spark: SparkSession, log: DataFrame, root: str, checkpoint: str, once: bool = True, compact_every: int = 8
) -> StreamingQuery:
    """Store the day sketches of each batch of log files under ``root``.

    A batch that runs again replaces its own sketches; every ``compact_every`` batches all are
    merged into one a day."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(day_sketches(batch), f"{root}/runs", batch_id)
        if (batch_id + 1) % compact_every == 0:
            versions.write_version(merged(versions.since_base(batch.sparkSession, root, DAY, batch_id)), f"{root}/bases", batch_id)
            versions.expire(batch.sparkSession, root, batch_id)

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """One sketch per day, as of the last batch."""
    return merged(versions.since_base(spark, root, DAY))


def active_listeners(spark: SparkSession, root: str) -> DataFrame:
    return rolling(stored_days(spark, root))
