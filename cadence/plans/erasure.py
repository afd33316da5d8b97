"""Erase listeners from stored tables, leaving no copy that still holds them.

A table is rewritten in two steps: the rows to keep are written beside it, then put in its
place in the same layout, which removes its old files. A run that is cut off in between leaves
the rows to keep complete, and can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import sinks
from cadence.operators.folders import remove_written, written
from cadence.plans.serving import Lookup
from cadence.session import new_run_dir


@dataclass(frozen=True)
class StoredTable:
    """A table that names listeners: how to read it, and how to write it in its own layout."""

    name: str
    id_col: str
    read: Callable[[], DataFrame]
    write: Callable[[DataFrame], None]


def parquet_folder(spark: SparkSession, name: str, path: str, id_col: str, partitions: Sequence[str] = ()) -> StoredTable:
    """A Parquet dataset, divided into folders by ``partitions``."""
    schema = spark.read.parquet(path).schema if not partitions else None

    def write(rows: DataFrame) -> None:
        if partitions:
            sinks.write_partitioned(rows, path, partitions)
        else:
            sinks.write_parquet(rows, path)

    return StoredTable(name, id_col, lambda: (spark.read.schema(schema) if schema else spark.read).parquet(path), write)


def quoted_csv(spark: SparkSession, name: str, path: str, id_col: str, columns: Sequence[str]) -> StoredTable:
    """A dataset of quoted CSV files."""
    return StoredTable(name, id_col, lambda: sinks.read_csv_quoted(spark, path, columns), lambda rows: sinks.write_csv_quoted(rows, path))


def keyed_table(spark: SparkSession, name: str, table: str, id_col: str, lookup: Lookup) -> StoredTable:
    """A lookup table of the catalog, stored in buckets by its key."""
    def write(rows: DataFrame) -> None:
        layout = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        sinks.write_keyed(rows, table, layout["Location"], lookup.partition_key, lookup.clustering, int(layout["Num Buckets"]))

    return StoredTable(name, id_col, lambda: sinks.read_keyed(spark, table), write)


def is_listener(id_col: str, ids: Sequence[int]) -> Column:
    """Whether an id, as text or number, equals one of ``ids``: for 15, ``'15'``, ``' 15'`` and
    ``'15.0'`` do. Ids that are missing or no numbers equal none."""
    number = F.trim(F.col(id_col).cast("string")).try_cast("decimal(38,9)")
    return F.coalesce(number.isin([int(i) for i in ids]), F.lit(False))


def erase_listeners(spark: SparkSession, stored: Sequence[StoredTable], ids: Sequence[int]) -> DataFrame:
    """Remove every row of the listeners ``ids`` from the tables; all other rows stay.

    One row per table: ``table_name``, ``removed_rows`` and ``kept_rows``. Tables without such
    rows are not rewritten, so a second run changes nothing."""
    report = []
    for table in stored:
        rows = table.read()
        theirs = is_listener(table.id_col, ids)
        removed, kept = rows.agg(F.count_if(theirs), F.count_if(~theirs)).first()
        if removed:
            aside = written(new_run_dir(spark, f"kept_{table.name}"))
            rows.where(~theirs).write.parquet(aside)
            table.write(spark.read.schema(rows.schema).parquet(aside))
            remove_written(spark, aside)
        report.append((table.name, removed, kept))
    return spark.createDataFrame(report, "table_name string, removed_rows bigint, kept_rows bigint")
