"""Tables kept current by micro-batches, one immutable version per batch.

Batch *n* reads the newest version written by an earlier batch, merges its rows and
writes version *n* into ``<root>/batch_id=<n>``. A replayed batch (after a failure)
overwrites its own version, so replays are harmless; readers take the newest version.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.folders import remove_written, written


def all_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:  # no version written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


_BATCH_DIR = re.compile(r"/batch_id=(\d+)/")


def version_ids(versions: DataFrame) -> list[int]:
    """Batch ids present, from the file listing alone (no file is opened)."""
    return sorted({int(m.group(1)) for f in versions.inputFiles() for m in [_BATCH_DIR.search(f)] if m})


def latest(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The newest version (optionally the newest older than batch ``before``), or None."""
    versions = all_versions(spark, root, schema)
    if versions is None:
        return None
    ids = [i for i in version_ids(versions) if before is None or i < before]
    if not ids:
        return None
    return versions.where(F.col("batch_id") == F.lit(ids[-1])).drop("batch_id")


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(written(f"{root}/batch_id={batch_id}"))


def _ids(spark: SparkSession, root: str, schema: T.StructType) -> list[int]:
    found = all_versions(spark, root, schema)
    return [] if found is None else version_ids(found)


def since_base(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Rows of the newest base under ``<root>/bases`` and of the batches under ``<root>/runs``
    after it, as of batch ``upto``; of several bases only one older than ``upto`` is read."""
    none = spark.createDataFrame([], schema)
    bases = [i for i in _ids(spark, f"{root}/bases", schema) if upto is None or i < upto]
    base = none if not bases else all_versions(spark, f"{root}/bases", schema).where(F.col("batch_id") == bases[-1])
    runs = all_versions(spark, f"{root}/runs", schema)
    if runs is None:
        return base.select(*schema.names)
    later = F.col("batch_id") > (bases[-1] if bases else -1)
    if upto is not None:
        later &= F.col("batch_id") <= upto
    return base.select(*schema.names).unionByName(runs.where(later).select(*schema.names))


def expire(spark: SparkSession, root: str, batch_id: int) -> None:
    """Remove what a base stored by batch ``batch_id`` makes superfluous.

    The base before it and the batches since that one stay: a replay of this batch needs them,
    and so does a reader that began before it ended. Only folders that this process wrote are
    removed."""
    schema = T.StructType([])
    older = [i for i in _ids(spark, f"{root}/bases", schema) if i < batch_id]
    if not older:
        return
    for i in older[:-1]:
        remove_written(spark, f"{root}/bases/batch_id={i}")
    for i in _ids(spark, f"{root}/runs", schema):
        if i <= older[-1]:
            remove_written(spark, f"{root}/runs/batch_id={i}")


# Tables in tiers: a merge takes in the latest batches only, and now and then the merged ones
# before it. A row is thus written anew a few times (the logarithm of the number of batches).
# Merging must not mind rows that it meets twice, as picking the latest row per key does not.


def _merged_by(batch_id: int, every: int) -> int:
    """The batch before the first one that the merge after batch ``batch_id`` takes in."""
    if every == 1:
        return -1
    span = every
    while (batch_id + 1) % (span * every) == 0:
        span *= every
    return batch_id - span


def tiers(spark: SparkSession, root: str, schema: T.StructType, after: int = -1, upto: int | None = None) -> DataFrame:
    """All stored rows, some of them perhaps twice, or only those stored after batch ``after``
    for a merge after batch ``upto``, which a replay of that batch writes anew."""
    parts = []
    for kind, last in (("bases", None if upto is None else upto - 1), ("runs", upto)):
        stored = all_versions(spark, f"{root}/{kind}", schema)
        if stored is not None:
            wanted = F.col("batch_id") > after
            parts.append(stored.where(wanted if last is None else wanted & (F.col("batch_id") <= last)).select(*schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


# What the last merge of a table took in: its batch, and the folders.
_taken_in: dict[str, tuple[int, list[str]]] = {}


def merge_tiers(rows: DataFrame, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], batch_id: int, every: int) -> None:
    """Store what ``merge`` makes of a batch's ``rows``. Each ``every``-th batch is merged with the
    latest ones before it and stored in their place, so its rows are written and shuffled once.

    What a merge took in stays until the next one, for a replay of its batch and for readers
    that began before it ended. Only folders that this process wrote are removed."""
    if (batch_id + 1) % every:
        write_version(merge(rows), f"{root}/runs", batch_id)
        return
    spark = rows.sparkSession
    merged_at, folders = _taken_in.get(root, (batch_id, []))
    if merged_at < batch_id:
        for folder in folders:
            remove_written(spark, folder)
    after = _merged_by(batch_id, every)
    taken = [f"{root}/{kind}/batch_id={i}" for kind, end in (("bases", batch_id - 1), ("runs", batch_id))
             for i in _ids(spark, f"{root}/{kind}", T.StructType([])) if after < i <= end]
    earlier = tiers(spark, root, schema, after, batch_id)
    write_version(merge(earlier.unionByName(rows.select(*schema.names))), f"{root}/bases", batch_id)
    _taken_in[root] = batch_id, taken
