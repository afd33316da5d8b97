"""Scans of raw source files: JSON catalog and log trees, CSV event trees, Parquet tables.

Each scan takes a declared schema, so Spark never spends a pass inferring one, and adds
the source file of each row from the file metadata so later steps can audit the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schemas import CSV_FIELDS, LOG_JSON, SONG_JSON
from cadence.session import configure


def _tree_reader(spark: SparkSession, glob: str = "*.json"):
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)


def scan_json_glob(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """All JSON-lines files matching a (multi-level) glob such as ``song_data/*/*/*/*.json``.

    Without a schema Spark infers one, which costs an extra pass over the files."""
    configure(spark)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(pattern)


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``, as JSON lines, plus its source file."""
    configure(spark)
    return _tree_reader(spark).schema(schema).json(root).withColumn("source_file", F.col("_metadata.file_path"))


def scan_song_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw catalog tree as landed records: source file, record position, record fields.

    A whole-file read keeps each record's position in its file (``record_no``), which a
    line-by-line read cannot know."""
    configure(spark)
    files = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("song_file"), "value")
    )
    lines = files.select(
        "song_file",
        F.posexplode(F.split(F.regexp_replace("value", r"\n+$", ""), "\n")).alias("record_no", "line"),
    )
    return lines.select(
        "song_file", F.col("record_no").cast("int").alias("record_no"),
        F.from_json("line", SONG_JSON).alias("r"),
    ).select("song_file", "record_no", "r.*")


def scan_log_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw event-log tree as landed rows: file path and its arrival (modification) time."""
    configure(spark)
    return (
        _tree_reader(spark).schema(LOG_JSON).json(root)
        .select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            *LOG_JSON.fieldNames(),
        )
    )


def scan_first_record(spark: SparkSession, root: str, schema: T.StructType = SONG_JSON) -> DataFrame:
    """Only the first record of each catalog file, as a row-by-row file loader sees it."""
    configure(spark)
    first_line = F.substring_index(F.col("value"), "\n", 1)
    return (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("song_file"), F.from_json(first_line, schema).alias("r"))
        .select("song_file", "r.*")
    )


# Quoted fields may hold line breaks, so a file is read whole by one task, in line order.
CSV_TREE_OPTIONS = {
    "recursiveFileLookup": True, "pathGlobFilter": "*.csv", "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "encoding": "UTF-8", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE",
}
CSV_TREE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in CSV_FIELDS])


def csv_file_name() -> Column:
    """The file a row comes from: its name, then its folder, so that files sort by name
    wherever in the tree they lie and two files of one name stay apart."""
    path = F.col("_metadata.file_path")
    return F.concat_ws(" ", F.regexp_extract(path, "[^/]*$", 0), F.regexp_extract(path, "^(.*)/", 1))


def csv_text(rows: DataFrame) -> list[Column]:
    """The CSV fields as text; a field left empty is an empty string, never NULL."""
    return [F.coalesce(rows[c], F.lit("")).alias(c) for c in CSV_FIELDS]


def scan_csv_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file under ``root`` at any depth, header skipped per file, all fields as text,
    with ``csv_file`` and ``line_no``.

    Fields come back as they were written, with spaces, quotes and line breaks. ``line_no``
    grows from line to line of a file but skips numbers."""
    configure(spark)
    rows = spark.read.options(**CSV_TREE_OPTIONS).schema(CSV_TREE_SCHEMA).csv(root)
    return rows.select(csv_file_name().alias("csv_file"), F.monotonically_increasing_id().alias("line_no"), *csv_text(rows))


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file set read with a typed schema (values that do not fit become NULL)."""
    configure(spark)
    return (
        spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
        .schema(schema).csv(path)
    )


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written Parquet table read back with a declared schema.

    The declared schema restores partition columns to their real types: without it a
    partition value such as ``'007'`` would be read back as the integer 7."""
    configure(spark)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def source_manifest(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per input file under ``root``: path and size in bytes, without reading contents."""
    configure(spark)
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
        .load(root).select("path", "length", "modificationTime")
    )


