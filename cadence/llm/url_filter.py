"""Judge pages by address rules and, where none fits, by their host's place in the link graph.

A host counts as trusted or distrusted if at least half of its pages fall under allowing or
blocking rules; one without pages, if a rule covers all of it. Trust spreads from there along
links, as a personalised PageRank; distrust spreads against the links, to the hosts that
point there. Hosts also count as linked with their parent domain, in both directions, so a
site's subdomains share its standing; domains under which anyone can register, such as
``com`` and ``co.uk``, link nobody. A host is blocked when distrust makes up at least
``threshold`` of the trust and distrust that reached it and at least ``least_share`` of what
would have reached it if every host were distrusted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.shared_tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""

STEPS = 8
EDGES_PER_TASK = 1_000_000
TURNED = "/"  # stands in no host

# Top-level domains, and their usual second levels under a country.
OPEN_DOMAIN = r"^([^.]*|(ac|co|com|edu|go|gob|gov|gv|mil|ne|net|or|org)[.][a-z]{2})$"


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in
    lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``verdict``; else null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                        F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_graph(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``src``, ``dst`` and ``weight``: links between hosts, and hosts with their parent domains."""
    own = pages.select(host_of(F.col(url_col)).alias("src"), F.col(html_col).alias("html"))
    links = (
        own.select("src", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("dst"))
        .withColumn("dst", F.translate("dst", UPPER, LOWER)).groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    )
    hosts = own.select("src").union(links.select("dst")).distinct().where("src != ''")
    # Every domain above a host: a.b.c has b.c and c.
    above = F.expr("transform(sequence(1, size(split(src, '[.]'))), i -> substring_index(src, '.', -i))")
    chain = hosts.select(F.explode(above).alias("src")).distinct()
    parent = chain.where("instr(src, '.') > 0").select("src", F.expr("substring(src, instr(src, '.') + 1)").alias("dst")).where(~F.col("dst").rlike(OPEN_DOMAIN))
    family = parent.union(parent.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    every = links.unionByName(family.withColumn("weight", F.lit(1.0)))
    return every.where("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _turned(host: str) -> Column:
    return F.concat(F.lit(TURNED), F.col(host))


def spread(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank for each column of ``seeds`` but ``host``.

    Ranks are written every ``STEPS`` steps, until all hosts together change by no more than
    ``tolerance`` between two writes. A step takes as many tasks as the edges need, so a small
    graph does not leave thousands of tiny shuffle files.
    """
    names = [c for c in seeds.columns if c != "host"]
    tasks = 1 + edges.count() // EDGES_PER_TASK
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = stored(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")).coalesce(tasks), "host_shares").coalesce(tasks)
    start = seeds.select("host", *[(F.lit(1.0 - damping) * F.col(c)).alias(c) for c in names]).coalesce(tasks)
    ranks, change = seeds.coalesce(tasks), tolerance + 1
    while change > tolerance:
        before = ranks
        for _ in range(STEPS):
            passed = ranks.join(shares, ranks["host"] == shares["src"]).select(
                F.col("dst").alias("host"), *[(F.col(c) * F.col("share") * damping).alias(c) for c in names])
            ranks = passed.unionByName(start).groupBy("host").agg(*[F.sum(c).alias(c) for c in names]).coalesce(tasks)
        ranks = stored(ranks, "host_ranks").coalesce(tasks)
        moved = before.select("host", *[(-F.col(c)).alias(c) for c in names]).unionByName(ranks).groupBy("host").agg(*[F.sum(c).alias(c) for c in names])
        change = max(c or 0.0 for c in moved.agg(*[F.sum(F.abs(c)) for c in names]).first())
    return ranks


def host_seeds(edges: DataFrame, judged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every ``host`` with ``trust``, ``distrust`` and ``expected``: 1 over the number of hosts
    where the rules settle that the host is trusted or distrusted, and for all hosts."""
    own = judged.groupBy("host").agg(*[
        F.avg(F.when(F.col("hit.verdict") == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")])
    hosts = edges.select(F.col("src").alias("host")).union(edges.select("dst")).union(own.select("host")).distinct().where("host != ''")
    whole = fitting_rule(F.col("host"), F.lit("/"), rules)["verdict"]
    shares = stored(hosts.join(own, "host", "left").select("host", *[
        F.coalesce(v, F.when(whole == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")]), "host_seeds")
    each = 1.0 / max(shares.count(), 1)
    return shares.select("host", F.when(F.col("allow") >= 0.5, each).otherwise(0.0).alias("trust"),
                         F.when(F.col("block") >= 0.5, each).otherwise(0.0).alias("distrust"), F.lit(each).alias("expected"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html", *,
               tolerance: float = 0.001, damping: float = 0.85, threshold: float = 0.5, least_share: float = 0.1) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    The longest fitting rule decides; without one, the host's ranks do. A host that neither
    trust nor distrust reaches, and a page without a host, are allowed. Null addresses and
    null pages count as empty; repeated rows are each judged. Rules are a hand-kept list
    and take part in the plan as constants.
    """
    edges = stored(host_graph(pages, url_col, html_col), "host_graph")

    parsed = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    hit = parsed.withColumn("hit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = host_seeds(edges, hit, rules)

    # Trust follows links and distrust goes against them. Both spread in one pass: the second
    # walks over a copy of the graph whose hosts are marked and whose links are turned round.
    turned = edges.select(_turned("dst").alias("src"), _turned("src").alias("dst"), "weight")
    none = F.lit(0.0)
    starts = seeds.select("host", "trust", none.alias("distrust"), none.alias("expected")).unionByName(
        seeds.select(_turned("host").alias("host"), none.alias("trust"), "distrust", "expected"))
    ranks = spread(edges.unionByName(turned), starts, damping, tolerance)
    ranks = ranks.groupBy(F.ltrim(F.col("host"), F.lit(TURNED)).alias("host")).agg(*[F.sum(c).alias(c) for c in ("trust", "distrust", "expected")])

    trust_, distrust_ = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    blocked = (distrust_ > 0) & (distrust_ >= F.lit(threshold) * (trust_ + distrust_)) & (distrust_ >= F.lit(least_share) * F.col("expected"))
    return hit.join(ranks, "host", "left").select(
        F.col(id_col), "host", "path", "hit.rule",
        F.coalesce("hit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        trust_.alias("trust"), distrust_.alias("distrust"))
