"""How text filters interact: what each one removes in every order they could run in.

A filter that looks strong may only repeat what an earlier one already did. The audit reads
the documents once, counts them by the set of filters they fail (a mask of one bit a filter),
and then follows every order of the filters over those few counts: a recursive query extends
each sequence of filters by every filter not yet in it, carrying the bits applied so far.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.shared_tables import stored

SPACES = r"[ \t-\r]+"


def quality_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of five filters on a text; a null text counts as empty.

    ``A`` under 200 words, ``B`` under half of the words distinct, ``C`` over 2% capitals
    (A-Z), ``D`` any of ``#$%&*|``. Words are runs of anything but ASCII white space.
    ``E``, a repeated text, needs the other documents: see ``count_failures``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 2,
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(
    docs: DataFrame, id_col: str, text_col: str, part_col: str, marks: DataFrame | None = None
) -> DataFrame:
    """Rows by part and set of failed filters: ``part``, ``mask``, ``n`` and a count per mark.

    Bit *k* of ``mask`` is the *k*-th filter of ``quality_filters``, and the last bit says that
    a row with a smaller id has the same text. Among rows of one text, all with the smallest id
    pass; rows without an id pass only if no row of that text has one. ``marks`` has
    ``id_col`` and 0/1 columns to count along (1 if any of an id's rows has 1). A null part is
    an empty string. An empty table gives no rows. Other columns of ``docs`` are not read.

    Texts are compared by SHA-256. Every step sums before it shuffles, so a text or part that
    holds much of the table is a few rows by the time it meets.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    filters = quality_filters(docs[text_col])
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(filters.values())]
    rows = docs.select(
        docs[id_col].alias("id"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    names = [] if marks is None else [c for c in marks.columns if c != id_col]
    if names:
        marks = marks.select(marks[id_col].alias("id"), *[marks[c] for c in names])
        rows = rows.join(marks.groupBy("id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in names]), "id", "left")
    sums = ["n", *names]
    by_id = rows.groupBy("id", "digest", "part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in names])
    # Per text and part: all rows, and those of the smallest id alone.
    texts = by_id.groupBy("digest", "part", "mask").agg(
        *[F.sum(c).alias(c) for c in sums], F.min(F.struct(F.col("id").isNull().alias("none"), "id", *sums)).alias("first"))
    lowest = texts.groupBy("digest").agg(F.min(F.struct("first.none", "first.id")).alias("lowest"))
    is_first = F.struct("first.none", "first.id").eqNullSafe(F.col("lowest"))
    passed = [F.when(is_first, F.col(f"first.{c}")).otherwise(F.lit(0)) for c in sums]
    again = 1 << len(filters)
    split = F.explode(F.array(
        F.struct("mask", *[p.alias(c) for p, c in zip(passed, sums)]),
        F.struct((F.col("mask") + again).alias("mask"), *[(F.col(c) - p).alias(c) for p, c in zip(passed, sums)])))
    cells = texts.join(lowest, "digest").select("part", split.alias("cell")).select("part", "cell.*")
    return cells.where("n > 0").groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in sums])


def _total(column: str, condition: str) -> str:
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (a, x) -> a + x.{column})"


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order in which the filters could run.

    ``counts`` is the result of ``count_failures``; letter *k* of ``letters`` names bit *k*.
    One row per ``part``, ``filter_order`` and ``step`` (from 1), with document counts within
    the part: ``kept`` after the step, ``removed`` at it, ``redundant`` (failing the filter but
    removed earlier), ``unique_fails`` (failing no other filter), ``<mark>_lost`` (removed at
    this step with that mark), and ``shapley``: what the step's filter removes, summed over all
    orders. No counts give no rows.
    """
    spark = counts.sparkSession
    marks = [c for c in counts.columns if c not in ("part", "mask", "n")]
    cells = stored(counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", *marks)).alias("cells")), "filter_cells")
    pool = ", ".join(f"named_struct('letter', '{x}', 'bit', {1 << k})" for k, x in enumerate(letters))
    removed = "x.mask & s.applied = 0 AND x.mask & l.bit > 0"
    metrics = {
        "kept": _total("n", "x.mask & (s.applied | l.bit) = 0"),
        "removed": _total("n", removed),
        "redundant": _total("n", "x.mask & s.applied > 0 AND x.mask & l.bit > 0"),
        "unique_fails": _total("n", "x.mask = l.bit"),
        **{f"{m}_lost": _total(m, removed) for m in marks},
    }
    names = ", ".join(metrics)
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # rows grow with the number of parts, never with the documents
    try:
        steps = stored(spark.sql(f"""
            WITH RECURSIVE steps(part, prefix, applied, step, {names}) AS (
                SELECT part, '', 0, 0, {", ".join("0L" for _ in metrics)} FROM {{cells}}
                UNION ALL
                SELECT s.part, concat(s.prefix, l.letter), s.applied | l.bit, s.step + 1, {", ".join(metrics.values())}
                FROM (SELECT part, prefix, applied, step,
                             explode(filter(array({pool}), y -> applied & y.bit = 0)) AS l FROM steps) s
                JOIN {{cells}} c ON c.part = s.part
            )
            SELECT part, prefix, step, {names} FROM steps WHERE step > 0""", cells=cells), "filter_steps")
    finally:
        spark.conf.set(limit, before)
    last = F.substring("prefix", -1, 1)
    # A sequence of k filters begins (all - k)! of the orders.
    begun = F.element_at(F.array(*[F.lit(factorial(len(letters) - k)) for k in range(1, len(letters) + 1)]), F.col("step"))
    shares = steps.groupBy("part", last.alias("letter")).agg(F.sum(F.col("removed") * begun).alias("shapley"))
    orders = steps.where(F.col("step") == len(letters)).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    orders = orders.withColumns({"prefix": F.expr("left(filter_order, step)"), "letter": F.expr("substring(filter_order, step, 1)")})
    return orders.join(steps, ["part", "prefix", "step"]).join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", *metrics, "shapley")
