"""Mix sources to target weights, choosing documents by weighted random order.

Each source gets a share of all words by its weight, at most ``most_repeats`` times what it
has; what a capped source cannot take is shared among the others by weight. A source is
taken in whole epochs first. The rest of its target goes to its documents in the order of
exponential keys ``-ln(u) / weight`` (Efraimidis and Spirakis), until their summed sizes
reach it. ``u`` comes from a hash of the document's id, so a rerun takes the same documents.

A source's order is never sorted as a whole: keys fall into ranges of about a thousand
documents, the ranges' sizes are summed, and only the range in which the target is reached
is put in order. What a source takes is then one cut key, which each document compares with
its own, so texts are not shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.shared_tables import sent_if_small, stored
from cadence.llm.text_arrays import marks_per_text, words_per_text

RANGE_ROWS = 1000
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


@F.arrow_udf(T.StructType([T.StructField("words", T.LongType()), T.StructField("ends", T.LongType())]))
def text_size(texts: pa.Array) -> pa.Array:
    """Runs of characters other than ASCII white space, and sentence ends; 0 for null."""
    words, ends = words_per_text(texts), marks_per_text(texts, SENTENCE_END)
    return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(ends, pa.int64())], ["words", "ends"])


def prose_weight(size: Column) -> Column:
    """Quality weight from 0.25 to 1: full for text with a sentence end in every 25 words."""
    return 0.25 + 0.75 * F.least(F.lit(1.0), size["ends"] * 25.0 / F.greatest(size["words"], F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """``source``, ``source_size``, ``source_rows``, ``target`` from one row per source.

    Sources take the weights in turn, in code point order with null last. Windows run over
    the per-source rows only.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Words per weight if every source before this one is capped; the first source that
    # stays below its own cap at that level settles it for all.
    level = (
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    return (
        sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight")).withColumn("level", level)
        .withColumn("turn", F.row_number().over(by_cap))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(everything)["level"])
        .select("source", "source_size", "source_rows",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_repeats: float = 3.0, seed: int = 29) -> DataFrame:
    """Every row of ``docs`` with ``mix``: ``size`` (words), ``source_size``, ``target`` (of
    its source, in words), ``copies`` (how often the mix holds it) and ``taken`` (words).

    A null source is a source of its own; a null text has no words. Rows that repeat an id
    are taken or left together; a row with a null id is placed by its text. Sources without
    words get a target of 0. An existing column ``mix`` is replaced; an empty table gives
    an empty result.
    """
    others = F.struct(*[docs[c] for c in docs.columns if c.lower() != "mix"])  # whatever they are called
    own = F.when(docs[id_col].isNull(), F.xxhash64(docs[text_col])).otherwise(F.xxhash64(docs[id_col]))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), own), 11)
    sized = docs.select(others.alias("row"), docs[source_col].alias("source"), text_size(docs[text_col]).alias("text_size"),
                        ((bits.cast("double") + 0.5) / float(1 << 53)).alias("u"))
    # u ** (1 / weight) falls as -ln(u) / weight grows and stays between 0 and 1.
    order = 1.0 - F.pow("u", 1.0 / prose_weight(F.col("text_size")))
    measured = sized.select("row", "source", F.col("text_size.words").alias("size"), order.alias("order"))

    narrow = stored(measured.select("source", "size", "order"), "mix_sizes")
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    plan = (
        source_targets(totals, weights, most_repeats)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("source_rows") / RANGE_ROWS))
    )
    plan = stored(plan, "mix_plan")
    sources = plan.count()

    def with_plan(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(sent_if_small(table, sources), rows["source"].eqNullSafe(table["plan_source"]), "left")

    named = plan.withColumnRenamed("source", "plan_source")
    ranged = with_plan(narrow, named).withColumn("range", F.floor(F.col("order") * F.col("ranges")))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    reached = (
        sums.withColumn("upto", upto).where("upto > rest").groupBy("source")
        .agg(F.min(F.struct("range", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
        .select(F.col("source").alias("plan_source"), "cut")
    )
    inside = with_plan(ranged.drop("plan_source"), reached).where("range = cut.range")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("order")) + F.col("cut.before")
    chosen = inside.withColumn("so_far", so_far).where("so_far - size / 2 <= rest")
    # The last range is taken up to this key; without one, up to where the range begins.
    last = chosen.groupBy("source").agg(F.max("order").alias("last")).select(F.col("source").alias("cut_source"), "last")
    cuts = (
        named.join(reached.withColumnRenamed("plan_source", "at_source"), F.col("plan_source").eqNullSafe(F.col("at_source")), "left")
        .join(last, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left")
        .select("plan_source", "source_size", "target", "epochs", "ranges", F.col("cut.range").alias("cut_range"), "last")
    )
    place = F.floor(F.col("order") * F.col("ranges"))
    extra = F.when(place < F.col("cut_range"), 1).when((place == F.col("cut_range")) & (F.col("order") <= F.col("last")), 1).otherwise(0)
    taken = with_plan(measured, stored(cuts, "mix_cuts")).withColumn("copies", F.col("epochs") + extra)
    return taken.select("row.*", F.struct("size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")).alias("mix"))
