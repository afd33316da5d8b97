"""Find licence notices in texts by ordered signatures, with DataFrame functions alone.

A signature's pattern runs only where its keyword occurs. Matches overlap often ("apache
license" inside "licensed under the apache license version 2 0"): a match that lies within
one of the same or a higher priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.license_rules import Signature, fixed_parts, signatures

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of ASCII letters and digits and of all non-ASCII characters.
OTHERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


# Phrases whose every occurrence is counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

SHARED_PART = "licen"

# Kept notices are gathered in blocks of this many, as adding to an array copies it.
BLOCK = 256


def spaced_words(text: Column) -> Column:
    """The text with A-Z in lower case and a space for every character outside words."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER + OTHERS, LOWER + " " * len(OTHERS))


def whole_words(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def places(words: str, pattern: str) -> str:
    """SQL for where ``pattern`` matches in ``words``: the numbers of its first word and of the
    one after its last. Control characters, which no word holds, mark the matches' ends."""
    marked = rf"regexp_replace({words}, {pattern}, '\u0001$0\u0002')"
    return rf"""
      transform(array(split({marked}, ' ')), marked -> zip_with(
        filter(transform(marked, (w, i) -> if(startswith(w, '\u0001'), i, null)), i -> i is not null),
        filter(transform(marked, (w, i) -> if(endswith(w, '\u0002'), i + 1, null)), i -> i is not null),
        (start, stop) -> struct(start, stop)))[0]"""


def _where_held(part: str, numbers: list[Column]) -> Column:
    """The lists ``numbers`` joined if ``_w`` holds ``part``, else an empty list."""
    return F.when(F.col("_w").contains(part), F.flatten(F.array(*numbers))).otherwise(F.array().cast("array<int>"))


def _matching(rules: list[Signature]) -> Column:
    """The numbers of the signatures that match ``_w``, each tried only where its keyword and
    then its longest fixed part occur. Most signatures hold ``licen``, so one look for that
    spares texts without it the search for their keywords."""
    groups: dict[str, dict[str, list[Column]]] = {}
    for i, rule in enumerate(rules):
        parts = fixed_parts(rule.pattern)
        shared = SHARED_PART if any(SHARED_PART in part for part in parts) else ""
        matches = F.col("_w").contains(parts[0]) & F.col("_w").rlike(whole_words(rule.pattern))
        groups.setdefault(shared, {}).setdefault(rule.keyword, []).append(F.array(F.when(matches, F.lit(i)).otherwise(F.lit(-1))))
    tried = [_where_held(shared, [_where_held(k, g) for k, g in keywords.items()]) for shared, keywords in groups.items()]
    return F.array_remove(F.flatten(F.array(*tried)), -1)


def scan_licenses(docs: DataFrame, text_col: str = "text", rules: list[Signature] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``licenses``, a struct of ``n_words``, ``phrases`` (counted
    phrase places: label, start and stop) and ``notices`` (kept signature matches: start,
    stop, priority, label). Places are numbers of words, from 0.

    Each row is judged by its text alone, so nothing is shuffled and repeated rows get the
    same result. A null or empty text has no words and no notices. An existing column
    ``licenses`` is replaced; other columns may have any name.
    """
    rules = rules or signatures()
    others = F.struct(*[docs[c] for c in docs.columns if c.lower() != "licenses"])
    words = F.trim(F.regexp_replace(spaced_words(docs[text_col]), " {2,}", " "))
    constants = F.array(*[
        F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(whole_words(r.pattern)).alias("pattern")) for r in rules])

    counted = F.expr("flatten(array(" + ",".join(
        f"if(contains(_w, '{phrase}'), transform({places('_w', repr(whole_words(phrase)))}, p -> struct('{label}' as label, p.start, p.stop)),"
        " cast(array() as array<struct<label:string,start:int,stop:int>>))"
        for phrase, label in PHRASES.items()) + "))")
    found = F.expr(f"""
      array_sort(flatten(transform(transform(_hits, i -> _rules[i]),
        r -> transform({places('_w', 'r.pattern')},
                       p -> struct(p.start as start, -p.stop as before, -r.priority as rank, r.label as label)))))""")
    # In order of start, longest first: a match lies within an earlier one exactly if that
    # one ends no sooner. reach holds, per priority from 4 down to 1, the furthest end so far.
    notices = "array<struct<start:int,stop:int,priority:int,label:string>>"
    kept = F.expr(f"""
      aggregate(
        transform(sequence(0, size(_found) div {BLOCK}), b -> slice(_found, b * {BLOCK} + 1, {BLOCK})),
        struct(array(-1, -1, -1, -1) as reach, cast(array() as array<{notices}>) as blocks),
        (all, block) -> aggregate(block,
          struct(all.reach as reach, cast(array() as {notices}) as kept),
          (a, d) -> if(array_max(slice(a.reach, 1, 5 + d.rank)) >= -d.before, a, struct(
            transform(a.reach, (e, i) -> if(i = 4 + d.rank, greatest(e, -d.before), e)) as reach,
            concat(a.kept, array(struct(d.start as start, -d.before as stop, -d.rank as priority, d.label as label))) as kept)),
          a -> struct(a.reach as reach, concat(all.blocks, array(a.kept)) as blocks)),
        all -> flatten(all.blocks))""")
    steps = (
        docs.select(others.alias("row"), words.alias("_w"))
        .withColumn("_hits", _matching(rules)).withColumn("_rules", constants)
        .withColumn("_found", found)
    )
    count = F.regexp_count("_w", F.lit("[^ ]+")).cast("long")
    return steps.select("row.*", F.struct(count.alias("n_words"), counted.alias("phrases"), kept.alias("notices")).alias("licenses"))
