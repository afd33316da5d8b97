"""Keyed merges and serial ids, checked against brute-force Python versions."""

import random

from pyspark.sql import functions as F

from cadence.operators.merge import first_per_key, insert_ignore, last_per_key, serial_id, upsert_columns, upsert_rows


def test_first_and_last_per_key(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, None), ("b", 4, "w"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["o"], ["v"]).collect()}
    last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], ["o"], ["v"]).collect()}
    assert first == {"a": "y", "b": "w", None: "n"}
    assert last == {"a": "x", "b": None, None: "n"}


def test_insert_ignore_keeps_existing_and_is_idempotent(spark):
    target = spark.createDataFrame([("SO1", "Dawn")], "song_id string, title string")
    batch = spark.createDataFrame(
        [("SO1", "Other", "f2"), ("SO2", "Dusk", "f3"), ("SO2", "Late", "f9")], "song_id string, title string, f string"
    )
    once = insert_ignore(target, batch, ["song_id"], ["f"])
    assert sorted(map(tuple, once.collect())) == [("SO1", "Dawn"), ("SO2", "Dusk")]
    twice = insert_ignore(once, batch, ["song_id"], ["f"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_columns_updates_only_level(spark):
    target = spark.createDataFrame([(1, "Ann", "free"), (3, "Cy", None)], "user_id long, name string, level string")
    batch = spark.createDataFrame(
        [(1, "Changed", "paid", 5), (1, "Changed", "free", 2), (2, "Bo", "free", 1), (2, "Bo2", "paid", 3)],
        "user_id long, name string, level string, o int",
    )
    rows = upsert_columns(target, batch, ["user_id"], ["level"], ["o"]).collect()
    merged = {r["user_id"]: (r["name"], r["level"]) for r in rows}
    assert merged == {1: ("Ann", "paid"), 2: ("Bo", "paid"), 3: ("Cy", None)}


def test_upsert_rows_last_write_wins(spark):
    target = spark.createDataFrame([(9, 0, "Old")], "s int, i int, song string")
    batch = spark.createDataFrame(
        [(9, 0, "Noon", 4), (9, 0, "Dusk", 5), (8, 1, "New", 1)], "s int, i int, song string, n int"
    )
    got = sorted(map(tuple, upsert_rows(target, batch, ["s", "i"], ["n"]).collect()))
    assert got == [(8, 1, "New"), (9, 0, "Dusk")]


def test_serial_id_is_consecutive_in_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a int, b double").repartition(7)
    numbered = serial_id(df, [F.col("a"), F.col("b")], start=101, name="id").collect()
    got = sorted((r["id"], r["a"], r["b"]) for r in numbered)
    expected = [(i + 101, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == expected
