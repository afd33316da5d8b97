"""Connected components of a graph of links, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import shared_root


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.col("v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that has a link.

    Alternates two steps until nothing changes: each id's larger neighbours, then its
    smaller ones, are linked to the smallest id seen around it. The number of rounds grows
    with the logarithm of the longest chain. A well-linked id is only ever a join key of
    many small rows, never one task's list. Links to itself and nulls are left out; an
    empty graph gives no rows.
    """
    shared_root(links.sparkSession)
    edges = (
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u is not null and v is not null and u != v").distinct().checkpoint()
    )
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        )
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
