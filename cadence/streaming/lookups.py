"""The three lookup tables kept current as CSV event files arrive.

Every stored row keeps its place in the files, and the row written last wins, so the tables
are the same whatever the order of arrival, the size of the batches or the number of restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.plans import serving
from cadence.streaming import versions
from cadence.streaming.sources import number_lines

KINDS = dict(column.split(" ", 1) for column in serving.LOOKUP_ROW.split(", ")) | {"csv_file": "string", "line_no": "long"}


def _schema(lookup: serving.Lookup) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{c} {KINDS[c]}" for c in (*lookup.keys, *serving.POSITION, *lookup.values)))


def _latest(rows: DataFrame, lookup: serving.Lookup) -> DataFrame:
    picked = rows.groupBy(*lookup.keys).agg(F.max(F.struct(*serving.POSITION, *lookup.values)).alias("_row"))
    return picked.select(*lookup.keys, "_row.*")


def lookup_tables_stream(
    spark: SparkSession, rows: DataFrame, root: str, checkpoint: str, once: bool = True, compact_every: int = 8
) -> StreamingQuery:
    """Merge each batch of CSV event rows into the three lookup tables under ``root``.

    A batch stores its own latest row per key; each ``compact_every``-th batch is merged with the
    latest ones before it, in tiers, so that the whole tables are seldom written anew. Restarts go
    on from ``checkpoint``, and a batch that runs again replaces what it stored."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        numbered = batch if "line_no" in batch.columns else number_lines(batch)
        extract = serving.event_extract(numbered, keep_position=True).persist()
        for name, lookup in serving.LOOKUPS.items():
            versions.merge_tiers(
                serving.usable_rows(extract, name), f"{root}/{name}", _schema(lookup), partial(_latest, lookup=lookup), batch_id, compact_every)
        extract.unpersist()

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_lookup_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables as of the last batch, by name."""
    tables = {}
    for name, lookup in serving.LOOKUPS.items():
        # Stored batches seldom share a key, so rows are brought together before they are sorted for
        # grouping; sorting them where they are read as well would not make them fewer.
        stored = versions.tiers(spark, f"{root}/{name}", _schema(lookup)).repartition(*lookup.keys)
        tables[name] = _latest(stored, lookup).select(*lookup.keys, *lookup.values)
    return tables
