"""Read the landed input tables with their declared schemas.

A landed table is a Parquet dataset named after the table under a root folder; reading
with the declared schema skips inference and keeps column types stable across loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import INPUT_SCHEMAS
from cadence.session import configure


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    configure(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def listen_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_log")


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_records")


def event_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_csv_rows")


def known_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_users")
