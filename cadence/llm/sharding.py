"""Shuffle documents into shards of equal row counts, in two passes.

The first pass scatters rows over buckets by a seeded hash of their id; the number of
buckets follows the size of the data, so that one bucket fits a task's memory. The second
pass permutes each bucket (Fisher-Yates) and gives its rows consecutive positions. A shard
is a range of positions, so shards differ by one row at most and each bucket is written to
one or two of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 32 << 20
BATCH_ROWS = 1000


def shuffle_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", *,
                        seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in
    the shard, without gaps from 0.

    The result depends on the rows and the seed alone, not on how the input is split. Rows
    with a null id are placed by their text; rows that repeat an id go to the same bucket.
    Columns of ``docs`` called ``shard`` or ``slot`` are replaced; an empty table gives an
    empty result.
    """
    id_field = docs[id_col]
    place = F.xxhash64(F.lit(seed), F.when(id_field.isNull(), F.xxhash64(docs[text_col])).otherwise(F.xxhash64(id_field)))
    bytes_, rows = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64), F.count("*")).first()
    buckets = max(1, -(-int(bytes_ or 0) // bucket_bytes))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(F.pmod(place, F.lit(buckets)).cast("int").alias("bucket"), place.alias("place"),
                         F.struct(*[docs[c] for c in kept]).alias("row"))
    counts = placed.groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    # One row per bucket of tens of megabytes: small at any size of the data.
    scattered = placed.join(F.broadcast(offsets), "bucket").repartitionById(buckets, F.col("bucket"))

    schema = T.StructType([T.StructField("row", placed.schema["row"].dataType), T.StructField("position", T.LongType())])

    def permute(batches):
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        # Rows arrive in any order: start from one that only their content decides.
        place = table.column("place").to_numpy()
        text = pa.compute.binary_length(table.column("row").combine_chunks().field(text_at)).fill_null(-1).to_numpy(zero_copy_only=False)
        order = np.lexsort((text, place))
        bucket, offset = table.column("bucket")[0].as_py(), table.column("offset")[0].as_py()
        order = np.random.default_rng([seed, bucket]).permutation(order)
        rows = table.column("row")
        for at in range(0, len(order), BATCH_ROWS):
            part = order[at : at + BATCH_ROWS]
            yield from pa.table({"row": rows.take(pa.array(part)),
                                 "position": pa.array(np.arange(at, at + len(part)) + offset)}).to_batches()

    text_at = [c.lower() for c in kept].index(text_col.lower())
    shard = F.expr(f"((position + 1) * {shards} - 1) div {max(rows, 1)}").cast("int")
    slot = F.col("position") - F.expr(f"(shard * {rows}L) div {shards}")
    permuted = scattered.mapInArrow(permute, schema).select("row", "position", shard.alias("shard"))
    return permuted.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of Parquet files, rows of a file in slot order."""
    sharded.write.partitionBy("shard").parquet(path)
