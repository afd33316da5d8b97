"""The n-gram Jaccard join against a comparison of every pair."""

import random
import re
import tracemalloc
from itertools import combinations

import pyarrow as pa

from cadence.llm.jaccard_join import GROUP_BYTES, near_duplicates, shingle_sets
from cadence.llm.text_arrays import WordReader, text_groups


def brute_force(rows, percent=80, width=5):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(1000)}"
    return words


def test_groups_match_every_pair(spark):
    # Texts made up for the test: copies with edits, chains of edits, and a shared passage.
    rng = random.Random(3)
    passage = [f"p{k}" for k in range(60)]
    rows, i = [], 0
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 12, 60, 150]))]
        for _ in range(rng.randrange(1, 9)):
            words = edited(words, rng, rng.choice([0, 0, 1, 2]))
            extra = passage if rng.random() < 0.3 else []
            rows.append((i, " ".join(words + extra)))
            i += 1
    rows += [(i, None), (i + 1, ""), (i + 2, " \t\n"), (i + 3, "One"), (i + 4, "one "), (i + 5, "x" * 3_000_000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("x", "n")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == brute_force(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "a b c d e f g h"
    rows = [(1, text, 0, 0), (1, text, 0, 0), (2, text, 0, 0), (None, text, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int, tile int")
    found = sorted((r[0] or 0, r[1], r[2]) for r in near_duplicates(docs).collect())
    assert found == [(0, 4, None), (1, 4, 1), (1, 4, 1), (2, 4, 1)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingling_a_batch_needs_little_memory():
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(600)) for i in range(1000)])
    reader = WordReader()
    tracemalloc.start()
    try:
        for a, b in text_groups(texts, GROUP_BYTES):
            shingle_sets(reader, texts[a:b], 5)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 5 * texts.nbytes
