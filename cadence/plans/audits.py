"""Audits of what a load reads: files, arrival delays, repeated lines, catalog conflicts.

These size the cleaning work before a load: how many lines are exact repeats, how late
files arrive, which catalog ids carry conflicting versions, and which input files exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import event_time_millis
from cadence.operators.relational import equal_rows_together


def duplicate_log_lines(log: DataFrame) -> DataFrame:
    """Per log file: lines, distinct lines (all columns compared) and repeated lines.

    Distinct rows are counted per file by grouping on the whole row with a multiplicity,
    so no file's rows need to sit in one task."""
    cols = log.columns
    per_row = equal_rows_together(log).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("log_file").agg(
        F.sum("_copies").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
    ).withColumn("repeated", F.col("lines") - F.col("distinct_lines"))


def late_file_report(log: DataFrame) -> DataFrame:
    """Per log file: its date, arrival, rows, rows from earlier days and time span."""
    file_date = F.to_date(F.regexp_extract(F.col("log_file"), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
    rows = log.select("log_file", "arrived_at", "ts", file_date.alias("file_date"))
    event_day = F.to_date(event_time_millis("ts"))
    return rows.groupBy("log_file", "file_date").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(event_day < F.col("file_date"), F.lit(1))).alias("late_rows"),
        event_time_millis(F.min("ts")).alias("first_ts"),
        event_time_millis(F.max("ts")).alias("last_ts"),
    )


def catalog_conflicts(records: DataFrame) -> DataFrame:
    """Song ids with more than one version, and artist ids with more than one location.

    Versions are counted from distinct (id, version) rows; NULLs equal each other."""
    def conflicts(kind: str, id_col: str, fields: list[str]) -> DataFrame:
        per_version = records.groupBy(id_col, *fields).agg(F.count(F.lit(1)).alias("_n"))
        return per_version.groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("bigint").alias("records")
        ).where(F.col("versions") > 1).select(F.lit(kind).alias("kind"), "id", "versions", "records")

    songs = conflicts("song", "song_id", ["title", "artist_id", "year", "duration"])
    artists = conflicts(
        "artist", "artist_id", ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    )
    return songs.unionByName(artists)


def first_record_per_file(records: DataFrame) -> DataFrame:
    """The first record (smallest record_no) of every catalog file, all columns unchanged."""
    cols = [c for c in records.columns if c not in ("song_file", "record_no")]
    picked = records.groupBy("song_file").agg(F.min(F.struct("record_no", *cols)).alias("_row"))
    return picked.select("song_file", "_row.*")


def source_file_manifest(records: DataFrame, log: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Every input file of the three sources with the number of rows read from it."""
    def files(df: DataFrame, col: str, source: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("path")).agg(F.count(F.lit(1)).alias("records")).select(
            "path", F.lit(source).alias("source"), "records"
        )

    return files(records, "song_file", "catalog").unionByName(files(log, "log_file", "log")).unionByName(
        files(csv_rows, "csv_file", "csv")
    )
