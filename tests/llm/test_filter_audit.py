"""The filter audit against plain counting over all orders, on rows made up for the test."""

import re
from collections import Counter
from itertools import permutations

from cadence.llm.filter_audit import audit_orders, count_failures

WORDS = " ".join(f"w{i}" for i in range(250))
TEXTS = [WORDS, WORDS, None, "", "a b", "a b", "SHOUT\tLOUD # 1", WORDS + " $", "x " * 400, "x " * 400, "É é", WORDS.upper(), WORDS]


def _failures(text: str, repeated: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeated}
    return "".join(k for k, fails in checks.items() if fails)


def _counted(rows, marks):
    """(part, order, step) -> kept, removed, redundant, unique_fails, good_lost, shapley."""
    least = {}
    for key, text, _ in rows:
        least[text or ""] = min(least.get(text or "", key), key)
    cells = Counter((part or "", _failures(text or "", least[text or ""] < key), marks.get(key, 0)) for key, text, part in rows)
    expected = {}
    for part in {c[0] for c in cells}:
        own, shapley = [(f, m, n) for (p, f, m), n in cells.items() if p == part], Counter()
        for order in permutations("ABCDE"):
            for k, letter in enumerate(order):
                early = [(f, m, n) for f, m, n in own if set(f) & set(order[:k])]
                here = [(f, m, n) for f, m, n in own if letter in f and not set(f) & set(order[:k])]
                gone, removed = sum(n for *_, n in early), sum(n for *_, n in here)
                shapley[letter] += removed
                expected[part, "".join(order), k + 1] = [
                    sum(n for *_, n in own) - gone - removed, removed, sum(n for f, _, n in early if letter in f),
                    sum(n for f, _, n in own if f == letter), sum(n for _, m, n in here if m)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return expected


def test_every_order_equals_plain_counting(spark):
    rows = [(i * 3 % 13, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, 9, 9) for r in rows], "id int, text string, part string, mask int, n int")
    marks = spark.createDataFrame([(0, 1), (0, 0), (3, 1), (6, None), (12, 1), (99, 1)], "id int, good int")
    got = audit_orders(count_failures(docs, "id", "text", "part", marks), "ABCDE").collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in got} == _counted(rows, {0: 1, 3: 1, 12: 1})
    assert len(got) == 3 * 120 * 5


def test_ids_missing_or_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (1, "a", "y"), (1, "a", "x"), (2, "a", "x"), (None, "b", "x")], "id int, text string, part string")
    repeated = {(r["part"], r["mask"] >> 4): r["n"] for r in count_failures(docs, "id", "text", "part").collect()}
    assert repeated == {("x", 0): 2, ("x", 1): 2, ("y", 0): 1}
    assert audit_orders(count_failures(docs.limit(0), "id", "text", "part"), "ABCDE").count() == 0
