"""Bring a stored fact up to date when catalog files arrive after the plays they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import event_time_seconds, hash_key
from cadence.operators import sinks
from cadence.operators.relational import filter_plays, whole_seconds
from cadence.plans import star
from cadence.session import new_run_dir


def _key(fact_id: Column) -> Column:
    """A short stand-in for a fact id, null ids included. Ids that share one are repaired together,
    which does no harm."""
    return F.xxhash64(fact_id)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows ``removed`` and ``added`` between two tables, repeats included, in ``change``."""
    rows = after.withColumn("_times", F.lit(1)).unionByName(before.withColumn("_times", F.lit(-1)))
    times = rows.groupBy(after.columns).agg(F.sum("_times").alias("_times")).where("_times <> 0")
    change = F.when(F.col("_times") > 0, "added").otherwise("removed").alias("change")
    # One byte for each repeat, since a row may be repeated very often.
    repeats = F.array_repeat(F.lit(0).cast("tinyint"), F.abs("_times").cast("int"))
    return times.select(*after.columns, change, F.explode(repeats)).drop("col")


def apply_late_catalog(spark: SparkSession, fact_table: str, log: DataFrame, catalog: DataFrame, delivery: DataFrame) -> DataFrame:
    """Match the stored fact's plays with a new delivery of catalog records.

    ``catalog`` holds the records of all earlier deliveries. Only plays that the delivery
    matches are looked at, with those that share a fact id with them: their rows are built anew
    from the whole catalog and replace the stored ones. Applying a delivery again therefore
    changes nothing. Returns every fact row ``removed`` or ``added``, in ``change``."""
    keys = delivery.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), whole_seconds("duration").alias("secs")).distinct()
    plays = filter_plays(log).withColumns({"secs": whole_seconds("length"), "_key": _key(hash_key("sessionId", event_time_seconds("ts")))})
    touched = plays.join(keys, ["song", "artist", "secs"], "left_semi").select("_key").distinct()
    whole = catalog.unionByName(delivery.join(catalog.select("song_file", "record_no"), ["song_file", "record_no"], "left_anti"))
    rebuilt, path = new_run_dir(spark, "fact_rebuilt"), new_run_dir(spark, "fact_changes")
    star.fact_refresh(plays.join(touched, "_key", "left_semi").select(log.columns), whole).write.parquet(rebuilt)
    again, stored = spark.read.parquet(rebuilt), spark.table(fact_table)

    # Every touched play has a row there, so its keys need no second look at the log.
    fact_key = _key(F.col("songplay_id")).alias("_key")
    rebuilt_keys, keyed = again.select(fact_key).distinct(), stored.withColumn("_key", fact_key)
    before = keyed.join(rebuilt_keys, "_key", "left_semi").select(stored.columns)
    _changes(before, again).write.parquet(path)
    changes = spark.read.parquet(path)
    if not changes.isEmpty():
        kept = keyed.join(rebuilt_keys, "_key", "left_anti").select(stored.columns)
        sinks.replace_table(spark, fact_table, kept.unionByName(again))
    return changes.select("change", *stored.columns)
