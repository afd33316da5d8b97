"""The trie of conversations against a dictionary of all beginnings, on turns made up for the test."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadence.llm.prefix_trie import prefix_trie, turn_lists

TALKS = {
    1: ["hello", "hi", "bye"], 2: ["hello", "hi"], 3: ["hello", "hi", "bye"], 4: ["hello", "what?", "bye", "bye"], 5: ["good day"],
    6: ["", "hi"], 7: [None, "hi"], 10_000: ["hello", "hi", "bye"], -5: ["hello", "hi", "bye", "again"], 8: ["long"] * 300}


def _nodes(talks):
    talks = {c: tuple(t or "" for t in turns) for c, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in sorted(talks.items()):
        for k in range(len(turns) + 1):
            members[turns[:k]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
    return sorted((
        members[n][0], len(n), members[n[:-1]][0] if n else -99, len(members[n]), len(children[n]), *below[n],
        hashlib.sha256(",".join(str(c) for c in members[n] if talks[c] == n).encode()).hexdigest()) for n in members)


def _turns(spark, talks):
    rows = [(c, k if k else None, "user", t, 0) for c, turns in talks.items() for k, t in enumerate(turns)]
    return spark.createDataFrame(rows, "conv long, turn int, role string, text string, depth int").repartition(3)


def _got(trie):
    return sorted(tuple(-99 if v is None else v for v in r) for r in trie.collect())


@pytest.mark.parametrize("most_turns", [100_000, 305, 4])
def test_nodes_whatever_bursts(spark, most_turns):
    talks = TALKS if most_turns > 4 else {c: t for c, t in TALKS.items() if len(t) < 9}
    lists = turn_lists(_turns(spark, talks), "conv", "turn", "role", "text")
    assert _got(prefix_trie(lists, most_turns=most_turns)) == _nodes(talks)


def test_conversations_without_turns_and_many_copies(spark):
    lists = turn_lists(_turns(spark, {1: ["a", "b"], 2: ["a"]}), "conv", "turn", "role", "text")
    bare = lists.select((F.col("conv_id") + 10).alias("conv_id"), F.expr("slice(turns, 1, 0)").alias("turns"))
    copies = lists.where("conv_id = 1").select(F.explode(F.expr("sequence(100L, 5000L)")).alias("conv_id"), "turns")
    talks = {1: ["a", "b"], 2: ["a"], 11: [], 12: []} | {c: ["a", "b"] for c in range(100, 5001)}
    assert _got(prefix_trie(lists.unionByName(bare).unionByName(copies))) == _nodes(talks)
    assert _got(prefix_trie(bare)) == _nodes({11: [], 12: []})
    assert prefix_trie(lists.limit(0)).count() == 0


def test_rows_without_a_conversation_take_no_part(spark):
    turns = spark.createDataFrame([(None, 1, "u", "x"), (1, 2, "u", "b"), (1, 1, None, "a"), (1, None, "u", "first")], "conv long, turn int, role string, text string")
    (row,) = turn_lists(turns, "conv", "turn", "role", "text").collect()
    assert row["conv_id"] == 1 and [t["size"] for t in row["turns"]] == [5, 1, 1]
