"""Keyed merges of a batch into an existing table, and consecutive ids across loads.

Parquet tables cannot be updated in place, so every merge computes the merged table as
a new DataFrame; the sink writes it to a new location before the table is repointed.
Per-key choices are aggregations over structs whose leading fields are the ordering
columns, so they combine partially on the map side and a key holding a third of the
rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _payload(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c not in order]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row that comes first in ``order`` (ties broken by the values)."""
    cols = list(cols) if cols is not None else _payload(df, keys, order)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *cols)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row that comes last in ``order`` (ties: the greater values)."""
    cols = list(cols) if cols is not None else _payload(df, keys, order)
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *cols)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def new_keys_only(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows insert-or-ignore adds: the first batch row of each key the target lacks.

    Appending these to the target is the whole merge, so an insert-only table never has
    to be rewritten."""
    cols = [c for c in target.columns if c not in keys]
    fresh = first_per_key(batch, keys, order, cols)
    return fresh.join(target.select(*keys), list(keys), "left_anti").select(*target.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert-or-ignore: existing rows stay; a new key takes its first batch row."""
    return target.unionByName(new_keys_only(target, batch, keys, order))


def upsert_columns(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert that updates only ``update`` columns from the latest batch row per key.

    Existing rows keep their other columns; a new key takes its other columns from its
    first batch row. A key without batch rows keeps its row unchanged (NULLs included)."""
    keep = [c for c in target.columns if c not in keys and c not in update]
    agg = batch.groupBy(*keys).agg(
        F.min(F.struct(*order, *keep)).alias("_first"),
        F.max(F.struct(*order, *update)).alias("_last"),
    ).withColumn("_in_batch", F.lit(True))
    merged = target.withColumn("_in_target", F.lit(True)).join(agg, list(keys), "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(F.col("_in_batch"), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c))
    return merged.select(*out)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Last write wins per key: the latest batch row replaces the stored row."""
    cols = [c for c in target.columns if c not in keys]
    latest = last_per_key(batch, keys, order, cols).withColumn("_in_batch", F.lit(True))
    renamed = latest.select(*keys, "_in_batch", *[F.col(c).alias(f"_b_{c}") for c in cols])
    merged = target.join(renamed, list(keys), "full")
    return merged.select(
        *keys, *[F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )


def serial_id(df: DataFrame, order: Sequence[str | Column], start: int | Column = 1, name: str = "id") -> DataFrame:
    """Consecutive ids ``start, start + 1, ...`` in ``order``, without a one-task global sort.

    Rows are range-partitioned and sorted, and every partition counts its rows off while the
    layout is checkpointed, so the numbers hold for good; the running total of the earlier
    partitions' counts (one small row per partition, broadcast) is added."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The upper bits of this id are the partition, the lower 33 the row's place in it.
    ranged = df.repartitionByRange(buckets, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = ranged.withColumn("_bucket", F.shiftright("_place", 33))
    counts = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    in_bucket = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (start_col + F.col("_offset") + in_bucket).cast("bigint"))
        .drop("_bucket", "_place", "_offset")
    )
