"""Vector and text search against scoring every candidate."""

import math
import random
import re

import numpy as np
import pytest

from cadence.llm import text_search
from cadence.llm.neighbours import nearest


def test_neighbours_find_most_of_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(900, 16)) + 2 * rng.normal(size=(6, 16))[rng.integers(0, 6, 900)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    found = {}
    for r in nearest(frame, "vec_id", "v", "vec_id % 20 = 0", k=10).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, got in found.items():
        score = (data * data[q]).sum(axis=1)
        exact = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 11)) and all(s == score[i] for _, i, s in got)
        hits += len(set(exact) & {i for _, i, _ in got})
    assert hits >= 0.9 * 10 * len(found)


def test_equal_vectors_tie_to_the_smaller_id(spark):
    frame = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(8)], "vec_id long, v array<double>")
    rows = nearest(frame, "vec_id", "v", "vec_id = 3", k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in rows] == [0, 1, 2, 4, 5]
    assert nearest(frame.limit(0), "vec_id", "v", "vec_id = 3").count() == 0


def test_pruned_search_equals_scoring_every_document():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lists, total = [], {}
        for _ in range(rng.integers(1, 6)):
            docs = np.sort(rng.choice(1000, rng.integers(1, 400), replace=False))
            scores = rng.choice([0.5, 1.0, 2.0, 4.0], len(docs))
            lists.append(text_search.postings(docs, scores))
            for d, s in zip(docs.tolist(), scores.tolist()):
                total[d] = total.get(d, 0.0) + s
        left_out = int(rng.integers(0, 1000))
        total.pop(left_out, None)
        exact = sorted(((s, d) for d, s in total.items()), key=lambda x: (-x[0], x[1]))[:10]
        assert text_search.best_documents(lists, 10, left_out) == exact


def test_many_queries_at_once_find_the_exact_best(monkeypatch):
    rng = np.random.default_rng(3)
    held = rng.random((60, 400)) < rng.choice([0.02, 0.1, 0.6], 60)[:, None]
    held[:, 200:240] = held[:, :1]  # equal documents
    score = np.where(held, rng.random((60, 1)), 0.0)
    term, doc = np.nonzero(held)
    queries = [np.flatnonzero(rng.random(60) < 0.4) for _ in range(50)]
    monkeypatch.setattr(text_search, "QUERY_ROWS", 16)
    shard = text_search.Shard(term, doc, score[term, doc], 60, 400)
    floors = np.zeros(50)
    for _ in range(2):  # again with the floors of the first time
        for own, at, (docs, found) in zip(queries, range(50), shard.search(queries, list(range(50)), 10, floors)):
            total = np.zeros(400)
            for t in own:
                total += score[t]
            total[at] = 0
            exact = [d for d in np.lexsort((np.arange(400), -total))[:10] if total[d] > 0]
            assert docs.tolist() == exact and found.tolist() == total[exact].tolist()


@pytest.mark.parametrize("options", [{}, {"terms": 200}])
def test_text_search_scores_by_bm25(spark, options):
    # Texts made up for the test.
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(5, 60)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "unique")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = text_search.search_similar(frame, "doc_id", "text", "doc_id % 50 = 0", k=5, **options).collect()
    words = {i: re.findall(r"\w+", t or "") for i, t in rows}
    held = {}
    for own in words.values():
        for w in set(own):
            held[w] = held.get(w, 0) + 1
    mean = sum(map(len, words.values())) / len(words)
    for q in (0, 50, 100, 150):
        score = {}
        for i, own in words.items():
            s = sum(math.log1p((len(words) - held[w] + 0.5) / (held[w] + 0.5)) * own.count(w) * 2.2
                    / (own.count(w) + 1.2 * (0.25 + 0.75 * len(own) / mean)) for w in set(words[q]) if held[w] > 1 and w in own)
            if s and i != q:
                score[i] = s
        exact = sorted(score, key=lambda i: (-round(score[i], 9), i))[:5]
        got = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [i for _, i, _ in got] == exact
        assert all(abs(s - score[i]) < 1e-9 for _, i, s in got)


def test_recall_on_plain_and_huge_vectors(spark, data_root):
    import os

    import numpy as np

    from cadence.llm.neighbours import nearest

    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet")).select("vec_id", "embedding")
    got = {}
    for r in nearest(table, "vec_id", "embedding", "vec_id % 20 = 0").collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    rows = [r for r in table.collect() if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"]) and any(r["embedding"])]
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = 0
    for query, near in got.items():
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -np.inf
        found += len(near & set(ids[np.argsort(-score)[:20]].tolist()))
    assert found >= 0.9 * 20 * len(got) > 0
    huge = spark.createDataFrame([(i, [1e170 * (i + 1), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert nearest(huge, "vec_id", "embedding", "vec_id = 0").count() == 4
