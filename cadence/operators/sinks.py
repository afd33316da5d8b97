"""Writers and table loads: Parquet datasets, quoted CSV, catalog tables, keyed layouts, JDBC.

Tables live in the Spark catalog as external Parquet tables whose files sit under a
caller-given folder, so dropping a table never deletes data a caller did not ask to lose,
and replacing one writes a new version folder and repoints the table only after the new
data has been checked.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.folders import remove_written, written
from cadence.operators.small_folders import mounted_folder, write_small_folders
from cadence.schemas import TableSpec


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], spread: str = "rebalance") -> None:
    """Replace a Parquet dataset partitioned into folders by ``cols``.

    ``spread`` says how rows reach the writers:

    * ``"rebalance"`` (few, large folders such as a fact by month): rows are rebalanced on
      the partition columns and the adaptive planner splits a large folder's rows over
      several tasks, so no single task writes a whole month.
    * ``"hash"`` (many small folders such as songs by artist): rows are hashed on the
      partition columns into the session's shuffle partitions, so each folder is written
      by one task as one file and the folders are spread over every task. Rebalancing here
      would let the planner merge the small data into one task that writes every folder.
      On storage mounted as a folder the tasks write these files themselves, which is many
      times faster there."""
    if spread == "rebalance":
        ready = df.hint("rebalance", *cols)
    elif spread == "hash":
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ready = df.repartition(n, *cols)
        folder = mounted_folder(df.sparkSession, path)
        if folder is not None:
            # An empty write replaces what was there.
            df.limit(0).write.mode("overwrite").partitionBy(*cols).parquet(path)
            write_small_folders(ready, folder, cols)
            return
    else:
        raise ValueError("spread must be 'rebalance' or 'hash'")
    ready.write.mode("overwrite").partitionBy(*cols).parquet(path)


CSV_WRITE_OPTIONS = {
    "header": True, "quoteAll": True, "quote": '"', "escape": '"', "escapeQuotes": True,
    "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""', "nullValue": "",
}
CSV_READ_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "emptyValue": "", "mode": "FAILFAST",
    # Every field is quoted, so no field is ever NULL: a quoted empty field is the empty
    # string, and the NULL marker is a value that cannot occur in text.
    "nullValue": "\u0000",
}


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header, every field quoted and quotes escaped by doubling."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a dataset written by ``write_csv_quoted`` back as text, byte for byte."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def create_tables(spark: SparkSession, namespace: str, specs: Sequence[TableSpec], root: str) -> None:
    """Create a namespace and its empty typed tables if absent (idempotent).

    A table that is created starts in a version folder of its own, so the files of an
    earlier, dropped table under the same root never show up in it."""
    create_namespace(spark, namespace, f"{root}/_namespace")
    for spec in specs:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{spec.name}` ({spec.ddl}) USING parquet "
            f"LOCATION '{_fresh_version(f'{root}/{spec.name}')}'"
        )


def drop_tables(spark: SparkSession, namespace: str, names: Sequence[str]) -> None:
    """Drop tables if present. The tables are external, so their files stay where they are."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")


def _aligned(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Columns of ``df`` in the table's order and types; unlisted columns become NULL."""
    target = spark.table(table).schema
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ])


def insert_select(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append by column name; columns the batch lacks are NULL."""
    _aligned(spark, table, df).write.insertInto(table, overwrite=False)


def load_dimension(spark: SparkSession, table: str, df: DataFrame, mode: str) -> None:
    """Insert a built table by position, replacing (``mode='replace'``) or appending."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    if mode == "append":
        df.write.insertInto(table, overwrite=False)
    else:
        replace_table(spark, table, df)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def _fresh_version(base: str) -> str:
    return written(f"{base}/_v-{uuid.uuid4().hex[:12]}")


# Table property that lists the stored versions of a table: their numbers and folders.
VERSIONS = "cadence.versions"


@dataclass
class NewVersion:
    """Rows written beside a live table, which does not show them before ``repoint``."""

    table: str
    path: str
    rows: DataFrame


def write_version(spark: SparkSession, table: str, df: DataFrame) -> NewVersion:
    """Write ``df`` (by position, in the table's types) to a fresh folder beside the table."""
    target = spark.table(table).schema
    typed = df.toDF(*target.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    path = _fresh_version(table_location(spark, table).rstrip("/").split("/_v-")[0])
    typed.write.mode("error").parquet(path)
    return NewVersion(table, path, spark.read.schema(target).parquet(path))


def stored_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """The folders of a table's stored versions by number; the highest is the current one."""
    listed = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(VERSIONS, "{}")
    return {int(number): path for number, path in json.loads(listed).items()}


def repoint(spark: SparkSession, version: NewVersion, number: int | None = None, keep: int = 2) -> None:
    """Make a written version the table's content, as its version ``number`` (by default the next).

    The latest ``keep`` versions stay, so that running readers of the one before can finish;
    files of older ones are removed if this process wrote them."""
    table, known = version.table, stored_versions(spark, version.table)
    number = max(known, default=0) + 1 if number is None else number
    before = table_location(spark, table)
    superseded = [known.pop(number)] if number in known else []
    if before not in (*known.values(), *superseded) and spark.table(table).isEmpty():
        superseded.append(before)  # the folder that the table was created with
    elif before not in (*known.values(), *superseded):
        known[number - 1] = before
    known[number] = version.path
    while len(known) > keep:
        superseded.append(known.pop(min(known)))
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version.path}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{VERSIONS}' = '{json.dumps(known)}')")
    spark.catalog.refreshTable(table)
    for path in superseded:
        remove_written(spark, path)


def discard(spark: SparkSession, version: NewVersion) -> None:
    """Remove a written version that will not become the table's content."""
    remove_written(spark, version.path)


def replace_table(
    spark: SparkSession, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Replace a table's rows without a window in which it is empty or half written.

    The new rows are written beside the current ones and read back; ``check`` may raise to
    abort, leaving the table untouched; only then is the table repointed. Returns the new
    rows as read back."""
    version = write_version(spark, table, df)
    if check is not None:
        try:
            check(version.rows)
        except Exception:
            discard(spark, version)
            raise
    repoint(spark, version)
    return version.rows


def load_fact(
    spark: SparkSession, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Replace all fact rows with a caller's query result, inserted by position."""
    return replace_table(spark, table, df, check)


KEY_HASH = "key_hash"


def write_keyed(
    df: DataFrame, table: str, path: str, partition_key: Sequence[str], clustering: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Lay a table out for one access path, as a catalog table at ``path``.

    Rows are bucketed on the whole partition key, so one value of a key's first column,
    however frequent, is spread over all buckets. Spark prunes buckets on a single column
    only, so a key of several columns is stored with its hash, ``key_hash``, which
    ``read_keyed`` leaves out. Rows are sorted by the partition key and then the clustering
    key. ``buckets`` defaults to the session's shuffle partitions, which grow with the data."""
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lead = partition_key[0]
    if len(partition_key) > 1:
        df, lead = df.withColumn(KEY_HASH, F.xxhash64(*partition_key)), KEY_HASH
    (
        df.repartition(buckets, lead)
        .write.mode("overwrite").format("parquet").option("path", path)
        .bucketBy(buckets, lead).sortBy(*partition_key, *clustering)
        .saveAsTable(table)
    )


def read_keyed(spark: SparkSession, table: str, **key: object) -> DataFrame:
    """A keyed table's rows, or those of one partition key given by value
    (columns in the key's order): one bucket is read."""
    rows = spark.table(table)
    if key:
        values = {c: F.lit(v).cast(rows.schema[c].dataType) for c, v in key.items()}
        for c, v in values.items():
            rows = rows.where(F.col(c) == v)
        if KEY_HASH in rows.columns:
            rows = rows.where(F.col(KEY_HASH) == F.xxhash64(*values.values()))
    return rows.drop(KEY_HASH)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict | None = None) -> None:
    """Deliver a table to a relational database over JDBC (``mode``: overwrite or append)."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
