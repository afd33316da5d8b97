"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import new_run_dir

BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Later steps read the files, so a lost executor costs no recomputation and a plan does
    not grow with the number of steps.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its counted rows, of a few numbers each, are at
    most ``BROADCAST_ROWS``; otherwise as it is, for a shuffled join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
