"""Related songs in very long sessions, and catalog names found by their pieces, on made-up rows."""

import random
import re
from collections import Counter
from itertools import combinations

from cadence.plans import related
from cadence.plans.related import together
from cadence.plans.suggestions import catalog_name_suggestions


def test_long_sessions_are_cut_but_lose_no_pair(spark):
    rng = random.Random(3)
    sessions = {1: set(range(900)), 2: set(range(600, 1300)), 3: {5, 7, 650, 2000}, 4: {5, 7}, 5: set(rng.sample(range(1300), 40)), None: {1, 2}}
    heard = spark.createDataFrame([(s, i) for s, ids in sessions.items() for i in ids], "session long, id long")
    counts = Counter(p for s, ids in sessions.items() if s is not None for p in combinations(sorted(ids), 2))
    expected = {(*p, n) for p, n in counts.items() if n > 1}
    assert {tuple(r) for r in together(heard.where("session is not null"), block=60).collect()} == expected


def test_tasks_that_make_pairs_grow_in_number_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(related, "PAIRS_OF_A_TASK", 1000, raising=False)

    def tasks(sessions, songs):
        heard = spark.range(sessions * songs).selectExpr(f"id div {songs} as session", f"id % {songs} as id")
        plan = together(heard)._jdf.queryExecution().optimizedPlan().toString()
        return max(map(int, re.findall(r"RepartitionByExpression \[session.*\], (\d+)", plan)), default=0)

    assert [tasks(0, 1), tasks(10, 20), tasks(10, 60), tasks(30, 60)] == [1, 2, 18, 54]  # of 60 songs, 1,800 pairs


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_names_within_two_edits(spark):
    rng = random.Random(5)

    def changed(text, edits):
        for _ in range(edits):
            at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
            text = text[:at] + ("" if kind == 0 else rng.choice("abcé ロ")) + text[at + (kind < 2):]
        return text

    catalog = [("".join(rng.choices("abcé ", k=rng.randrange(0, 9))), "".join(rng.choices("abロ", k=rng.randrange(0, 7)))) for _ in range(60)]
    catalog = [(f"S{i % 50}", *names) for i, names in enumerate(catalog)]
    played = [(changed(t, rng.randrange(3)), changed(a, rng.randrange(3))) for _, t, a in catalog] * 2 + [("  AB  c", "B"), (None, "a"), ("a", None)]
    log = spark.createDataFrame([("NextSong", s, a, i) for i, (s, a) in enumerate(played)], "page string, song string, artist string, ts long")
    records = spark.createDataFrame(catalog, "song_id string, title string, artist_name string")

    def plain(text):
        return " ".join(text.split()).lower()

    exact, expected = {c[1:] for c in catalog}, set()
    for pair, plays in Counter(p for p in played if None not in p).items():
        if pair not in exact:
            near = {}
            for song_id, title, name in catalog:
                d = _edits(plain(pair[0]), plain(title)) + _edits(plain(pair[1]), plain(name))
                near[song_id] = min(d, near.get(song_id, 9))
            least = min(near.values())
            expected |= {(*pair, i, d, plays) for i, d in near.items() if d == least <= 2}
    assert {r[3] for r in expected} == {0, 1, 2}
    got = [tuple(r) for r in catalog_name_suggestions(log, records).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
