"""Streaming readers of landing folders.

A landing folder receives files over time. Two layouts are read:

* ``parquet`` - files already carrying the landed columns (``listen_log`` /
  ``event_csv_rows`` layout, with source file name and arrival time);
* ``json`` / ``csv`` - raw source files, whose path and modification time become the
  source file name and arrival time.

Files are picked up oldest first; a file is always read whole within one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schemas import EVENT_CSV_ROWS, LISTEN_LOG, LOG_JSON
from cadence.session import configure
from cadence.sources.files import CSV_TREE_OPTIONS, CSV_TREE_SCHEMA, csv_file_name, csv_text


def _reader(spark: SparkSession, max_files: int | None):
    # By default a file much older than the newest one seen is skipped; late files must count.
    r = spark.readStream.option("latestFirst", False).option("maxFileAge", "36500d")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


def log_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """The event log as a stream of landed rows (``listen_log`` columns)."""
    configure(spark)
    r = _reader(spark, max_files)
    if fmt == "parquet":
        return r.schema(LISTEN_LOG).parquet(landing)
    if fmt == "json":
        return r.option("recursiveFileLookup", True).schema(LOG_JSON).json(landing).select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_modification_time").alias("arrived_at"), *LOG_JSON.fieldNames(),
        )
    raise ValueError("fmt must be 'parquet' or 'json'")


def csv_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """CSV event rows as a stream (``event_csv_rows`` columns: file, line number, fields).

    A stream cannot number rows, so for ``fmt='csv'`` (a tree of raw files) ``line_no`` is
    missing; ``number_lines`` adds it to each batch."""
    configure(spark)
    r = _reader(spark, max_files)
    if fmt == "parquet":
        return r.schema(EVENT_CSV_ROWS).parquet(landing)
    if fmt == "csv":
        rows = r.options(**CSV_TREE_OPTIONS).schema(CSV_TREE_SCHEMA).csv(landing)
        return rows.select(csv_file_name().alias("csv_file"), *csv_text(rows))
    raise ValueError("fmt must be 'parquet' or 'csv'")


def number_lines(batch: DataFrame) -> DataFrame:
    """A batch of raw CSV rows, as it was read, with ``line_no`` growing along each file."""
    return batch.withColumn("line_no", F.monotonically_increasing_id())
