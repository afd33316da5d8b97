"""Approximate nearest neighbours by largest inner product, by collision counting.

Vectors are stretched by one coordinate to equal length, so the largest inner product is the
smallest distance. Each of ``projections`` random directions gives every block of vectors one
sorted array of projections. Around a query's own projection a window opens in each array;
a vector collides with the query once for every window it lies in. Windows widen step by
step (virtual rehashing: a wider bucket centred on the query, from the same array), and the
vectors that have collided ``threshold`` times are verified by their exact inner products.
A query is done with a block once enough vectors have been verified there.

Blocks hold a bounded number of vectors and of queries, and every block of vectors meets
every block of queries; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
# In a small block a share of the vectors is too few to hold the nearest ones.
LEAST_VERIFIED = 1_000


def matrix(column) -> np.ndarray:
    """The vectors of a list column, all of one length, as doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products whose value depends on the two vectors alone, so equal vectors tie."""
    return (vectors * query).sum(axis=1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, *, k: int,
                 projections: int, threshold: float, enough: float, largest: float, longest: float, seed: int = 5) -> list[tuple]:
    """(query, id, score) of the ``k`` best vectors found in one block for each query.

    ``largest`` is the greatest absolute component of all vectors, and ``longest`` the length of
    the longest one after division by it, so no finite vector is too large to be searched."""
    n, size = vectors.shape
    scaled, scaled_queries = vectors / largest, queries / largest
    stretch = np.sqrt(np.maximum(longest**2 - (scaled**2).sum(axis=1), 0.0))
    directions = np.random.default_rng(seed).standard_normal((size + 1, projections))
    placed = np.ascontiguousarray((np.column_stack([scaled, stretch]) @ directions).astype(np.float32).T)
    order = np.argsort(placed, axis=1, kind="stable")
    arrays = np.take_along_axis(placed, order, axis=1)
    # A query keeps its direction and takes the common length, without the extra coordinate.
    scale = longest / np.maximum(np.sqrt((scaled_queries**2).sum(axis=1, keepdims=True)), 1e-300)
    centres = ((scaled_queries * scale) @ directions[:size]).astype(np.float32)
    least, wanted = int(np.ceil(threshold * projections)), min(n, max(LEAST_VERIFIED, 4 * k, int(enough * n)))
    found = []
    for q, (own, centre) in enumerate(zip(query_ids, centres)):
        width = 0.8 * longest
        low = high = [int(np.searchsorted(arrays[j], centre[j])) for j in range(projections)]
        hits = np.zeros(n, np.int64)
        while True:
            wider = [(np.searchsorted(arrays[j], centre[j] - width), np.searchsorted(arrays[j], centre[j] + width, "right"))
                     for j in range(projections)]
            new = [part for j, (a, b) in enumerate(wider) for part in (order[j, a : low[j]], order[j, high[j] : b])]
            hits += np.bincount(np.concatenate(new), minlength=n)
            low, high = zip(*wider)
            near = np.flatnonzero(hits >= least)
            if len(near) >= wanted or all(b - a == n for a, b in wider):
                break
            width *= 1.2
        near = near[ids[near] != own]
        if len(near) > k:  # sums in any order differ in the last digits only; nothing that close is left out
            rough = scaled[near] @ scaled_queries[q]
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * longest**2]
        score = exact_products(vectors[near], queries[q])
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), own), ids[near][best], score[best]))
    return found


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: str, *, k: int = 20, projections: int = 48,
            threshold: float = 0.6, enough: float = 0.3) -> DataFrame:
    """The ``k`` nearest vectors found for each row that the SQL condition ``is_query`` picks:
    ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the inner product in doubles.

    A vector is never its own neighbour, ties go to the smaller id, and with ``k`` others or
    fewer all are returned. Vectors that are null or zero, hold null or non-finite
    components, or have another length than most do not take part, neither does a row with
    a null id. Each id should occur once. ``enough`` is the share of a block that is verified
    for a query.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.expr(is_query).alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    rows = rows.where(F.size("v") == size)
    total, asking, largest = rows.agg(
        F.count("*"), F.count_if(F.col("asks")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    longest = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + (x / F.lit(largest)) ** 2)))).first()[0]
    blocks, query_blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asking // QUERY_ROWS))

    def part(n: int, salt: str):
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    stored = rows.select("id", "v", F.lit(False).alias("asks"), part(blocks, "row").alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where("asks").select("id", "v", "asks", every(blocks).alias("block"), part(query_blocks, "query").alias("query_block"))

    def run(table):
        asks = table.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        ids, data = table.column("id").to_numpy(), matrix(table.column("v"))
        order = np.argsort(ids, kind="stable")
        asks, ids, data = asks[order], ids[order], data[order]
        found = search_block(ids[~asks], data[~asks], ids[asks], data[asks], k=k, projections=projections,
                             threshold=threshold, enough=enough, largest=largest, longest=longest) if (~asks).any() else []
        kinds = (np.int64, np.int64, np.float64)
        columns = [np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in enumerate(kinds)]
        return pa.table(dict(zip(("query_id", "found", "score"), columns)))

    found = stored.unionByName(asked).groupBy("block", "query_block").applyInArrow(run, "query_id long, found long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(id_col), "score")
