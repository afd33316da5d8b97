"""Licence notices, address rules, mixing and sharding on small made-up rows."""

import random
import re
import time

from pyspark.sql import functions as F

from cadence.llm import license_rules
from cadence.llm.license_rules import signatures
from cadence.llm.licenses import PHRASES, scan_licenses, whole_words
from cadence.llm.mixing import mix_sources, source_targets
from cadence.llm.sharding import shuffle_into_shards, write_shards
from cadence.llm.url_filter import Rule, host_of, judge_urls, path_of, spread


def test_notices_and_suppression(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "mit license MIT-License mit licenses", None, "", "Plain words only",
             "GNU Lesser General Public License v2.1 or any later version", "MIT License " * 300]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, licenses int")
    rows = {r["i"]: r["licenses"] for r in scan_licenses(frame).select("i", "licenses").collect()}
    assert [n["label"] for n in rows[0]["notices"]] == ["apache-2.0"]
    assert [(p["label"], p["start"]) for p in rows[1]["phrases"]] == [("mit", 0), ("mit", 2)]
    assert rows[1]["n_words"] == 6
    for i in (2, 3, 4):
        assert rows[i]["phrases"] == [] and rows[i]["notices"] == []
    assert rows[2]["n_words"] == 0 and rows[4]["n_words"] == 3
    assert [n["label"] for n in rows[5]["notices"]] == ["lgpl-2.1+"]
    assert len(rows[6]["phrases"]) == 300
    assert scan_licenses(frame.limit(0)).count() == 0


def test_short_notices_without_the_word_licence(spark):
    # Notices made up for the test.
    texts = {"Released under Apache 2.0": "apache-2.0", "BSD 3-Clause": "bsd-3-clause", "WTFPL": "wtfpl", "MPL 2.0": "mpl-2.0",
             "Under the same terms as Perl itself": "perl", "(CC) BY-SA 4.0": "cc-by-sa-4.0",
             "Altered source versions must be plainly marked as such, and must not be misrepresented": "zlib",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit"}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: [n["label"] for n in r["licenses"]["notices"]] for r in scan_licenses(frame).collect()}
    assert got == {t: [label] for t, label in texts.items()}


def test_notices_equal_a_plain_scan_of_every_signature(spark):
    rng = random.Random(5)
    parts = ["Apache License", "MIT license", "GNU General Public License", "version 2.0", "v3", "or any later version", "BSD 3-Clause",
             "licensed under the", "CC BY-SA 4.0", "é", "all rights reserved;", "words", "mit", "license", "\n", "the unlicense"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(150)] + [" ".join(rng.choices(parts, k=2000))]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in scan_licenses(frame).collect():
        words = re.sub("[^a-z0-9\x80-\U0010ffff]+", " ", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"])).strip()
        found = [(words[: m.start()].count(" "), words[: m.end()].count(" ") + 1, r.priority, r.label)
                 for r in signatures() for m in re.finditer(whole_words(r.pattern), words)]
        found.sort(key=lambda n: (n[0], -n[1], -n[2], n[3]))
        kept = []
        for start, stop, priority, label in found:
            if not any(e >= stop and p >= priority for _, e, p, _ in kept):
                kept.append((start, stop, priority, label))
        assert [tuple(n) for n in row["licenses"]["notices"]] == kept
        assert row["licenses"]["n_words"] == len(words.split())
        phrases = sorted((p["label"], p["start"]) for p in row["licenses"]["phrases"])
        w = words.split()
        assert phrases == sorted((label, i) for phrase, label in PHRASES.items() for i in range(len(w))
                                 if w[i : i + len(phrase.split())] == phrase.split())


def test_many_notices_in_one_text_take_time_in_proportion(spark):
    frame = spark.createDataFrame([("MIT License " * 32_000,)], "text string")
    begun = time.monotonic()
    row = scan_licenses(frame).select("licenses").first()[0]
    assert len(row["phrases"]) == len(row["notices"]) == 32_000 and row["notices"][-1]["start"] == 63_998
    assert time.monotonic() - begun < 40


def test_every_keyword_is_in_its_pattern_and_hundreds_are_written_by_hand():
    assert all(s.keyword in s.pattern for s in signatures())
    parts = {r"ab(?: c(?:d|e)?)? fgh[xy]z": " fgh", "a.{1,9}? bcd": " bcd", "colou?r": "colo", "ab|cd": "", "x{2}yz+": "yz"}
    assert {p: license_rules.fixed_parts(p)[0] for p in parts} == parts
    assert len(license_rules._HAND_WRITTEN.strip().splitlines()) >= 200


def test_urls(spark):
    urls = ["http://A.Example.net/en/1?q=1", "https://example.net/de", "no-address", None, "http://x.fine.org/fr/1", "http://x.fine.org/de#/fr/",
            "http://bad.example.com/de/", "http://bad.example.com/en/", "http://links.to/x", "x://", "http://other.io"]
    html = {8: '<a HREF="//Bad.example.com/a">', 10: '<a href="http://x.fine.org/">'}
    rows = [(i, u, html.get(i)) for i, u in enumerate(urls)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
    got = {r["page_id"]: r for r in judge_urls(frame, rules).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in (0, 5, 2, 3, 9)] == [
        ("a.example.net", "/en/1"), ("x.fine.org", "/de"), ("", ""), ("", ""), ("", "")]
    assert [got[i]["rule"] for i in range(8)] == ["example.net/en/", "net/", None, None, "org/fr/", None, "example.com/de/", None]
    assert [got[i]["verdict"] for i in range(11)] == [
        "allow", "block", "allow", "allow", "allow", "allow", "block", "block", "block", "allow", "allow"]
    assert judge_urls(frame.limit(0), rules).count() == 0
    parts = frame.select(host_of(F.col("url")).alias("h"), path_of(F.col("url")).alias("p"), "url").collect()
    for r in parts:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        assert (r["h"], r["p"]) == ((m[1].lower(), m[2]) if m else ("", ""))


def test_a_rule_for_one_path_leaves_other_hosts_and_paths_alone(spark):
    urls = ["http://example.com/de/1", "http://example.com/en/1", "http://example.com/en/2", "http://other.com/", "http://a.co.uk/", "http://spam.co.uk/"]
    frame = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [Rule("block", "example.com", "/de/"), Rule("block", "spam.co.uk"), Rule("allow", "example.org")]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(frame, rules).collect()}
    assert [got[i] for i in range(6)] == ["block", "allow", "allow", "allow", "allow", "block"]


def test_ranks_reach_hosts_many_links_away(spark):
    edges = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(14)], "src string, dst string, weight double")
    seeds = spark.createDataFrame([("h0", 1.0)], "host string, rank double")
    got = {r["host"]: r["rank"] for r in spread(edges, seeds, 0.85, 0.001).collect()}
    assert all(abs(got[f"h{i}"] - 0.15 * 0.85**i) < 0.001 for i in range(15))


def test_targets_share_out_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 500, 1), (None, 0, 1)], "source string, source_size long, source_rows long")
    got = {r["source"]: r["target"] for r in source_targets(sizes, (5.0, 2.0, 1.0), 3.0).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert abs(got["b"] - 1480 * 2 / 3) < 1e-6 and abs(got["c"] - 1480 / 3) < 1e-6


def test_mix_takes_whole_epochs_first_and_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7) + ".", "abc"[i % 3] if i % 11 else None, 1) for i in range(3000)] + [(5000, None, "a", 1), (None, "x y", "b", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    mixed = mix_sources(frame).select("doc_id", "source", "mix.*")
    assert mixed.count() == 3002
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("g"), F.min("copies").alias("low"), F.max("copies").alias("high")).collect():
        assert abs(r["t"] - r["g"]) <= 8 and r["high"] - r["low"] <= 1
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(frame.repartition(7)).select("doc_id", "source", "mix.*").collect()))
    assert mix_sources(frame.limit(0)).count() == 0


def test_shards_hold_every_row_once_in_gapless_slots(spark, scratch):
    rows = [(i if i % 50 else None, "x" * (i % 90) if i % 13 else None, "s") for i in range(1003)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    sharded = shuffle_into_shards(frame, 4, bucket_bytes=10_000)
    write_shards(sharded, f"{scratch}/shards")
    back = spark.read.schema(sharded.schema).parquet(f"{scratch}/shards").collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in back) == sorted((str(a), str(b)) for a, b, _ in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in back if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (250, 251)
    assert shuffle_into_shards(frame.limit(0), 4).count() == 0


def test_columns_named_like_the_operators_own_pass_through(spark):
    names = ["target", "last", "epochs", "copies_", "copies", "size", "order", "range", "position", "row", "bucket", "place", "_s", "_w", "words"]
    frame = spark.createDataFrame([(i, "some words here", "a", *names) for i in range(20)],
                                  ["doc_id", "text", "source", *names])
    for result, added in ((mix_sources(frame), ["mix"]), (shuffle_into_shards(frame, 3), ["shard", "slot"]), (scan_licenses(frame), ["licenses"])):
        assert result.columns == frame.columns + added
        assert {tuple(r) for r in result.select(*names).collect()} == {tuple(names)} and result.count() == 20
