"""Small relational building blocks and column helpers on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from cadence.functions.columns import calendar_parts, cast_numeric, coerce_decimals, hash_key, weekday_number
from cadence.operators import relational as R
from cadence.plans import star
from cadence.sources import files
from tests import fixtures


def test_projections(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert R.project_rename(df, {"z": "zed", "x": "ex"}).columns == ["zed", "ex"]
    picked = R.project_positions(df, [2, 0], ["last", "first"])
    assert picked.columns == ["last", "first"] and tuple(picked.first()) == (2.0, 1)


def test_filters(spark):
    log = fixtures.log(spark)
    assert R.filter_plays(log).count() == 5
    lower = log.withColumn("page", F.lit("nextsong"))
    assert R.filter_plays(lower).count() == 0
    assert R.filter_known_users(log).count() == 5
    assert R.filter_equals(log, sessionId=9, itemInSession=0).count() == 2
    rows = spark.createDataFrame([("",), (None,), (" ",), ("x",)], "a string")
    assert sorted(r[0] for r in R.filter_nonempty(rows, "a").collect()) == [" ", "x"]


def test_find_song_and_first_match(spark):
    cat = fixtures.catalog(spark)
    songs, artists = star.songs_first(cat), star.artists_first(cat)
    assert [tuple(r) for r in R.find_song(songs, artists, "Dawn", "Ash", 200.25).collect()] == [("SO1", "AR1")]
    assert R.find_song(songs, artists, "Dusk", "Ash", 240.25).count() == 0
    matched = R.lookup_first_match(R.filter_plays(fixtures.log(spark)), songs, artists)
    assert matched.count() == 5


def test_joins_by_rule(spark):
    cat, plays = fixtures.catalog(spark), R.filter_plays(fixtures.log(spark))
    assert R.join_by_title(plays, cat).count() == 8
    by_name = R.join_artist_name(plays, star.artists_distinct(cat))
    assert by_name.count() == 7  # three Ash plays times two Ash rows, one Birch play
    assert R.join_artist_title(by_name, star.songs_distinct(cat)).count() == 7
    assert R.join_catalog_left(plays, cat).count() == 6


def test_join_time_adds_year_and_month(spark):
    fact = spark.createDataFrame([(1541289600250, "SO1")], "start_time long, song_id string")
    time = star.time_dim(fixtures.log(spark), "millis")
    row = R.join_time(fact, time).first()
    assert (row["year"], row["month"]) == (2018, 11)


def test_aggregates_ordering_and_union(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id int")
    assert sorted((r[0] is None, r[1]) for r in R.plays_per_user(fact).collect()) == [(False, 1), (False, 2), (True, 1)]
    assert R.average_plays_per_user(fact).first()[0] == 1.33
    assert R.row_count(fact).first()[0] == 4
    assert R.distinct_rows(fact, ["user_id"]).count() == 3
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [r["k"] for r in R.order_by_clustering(df, ["k"]).collect()] == [1, 2, 3]
    assert [r["k"] for r in R.preview(df, 2, ["k"]).collect()] == [1, 2]
    assert R.concat_batches(df, df, df.select("v", "k")).count() == 9


def test_numeric_narrowing(spark):
    df = spark.createDataFrame([(200.75, "12", "x")], "d double, i string, bad string")
    truncated = coerce_decimals(df, {"d": "decimal(18,0)"}, "truncate").first()["d"]
    rounded = coerce_decimals(df, {"d": "decimal(18,0)"}, "round").first()["d"]
    assert (int(truncated), int(rounded)) == (200, 201)
    cast = cast_numeric(df, {"i": "int", "bad": "int"}).first()
    assert (cast["i"], cast["bad"]) == (12, None)


def test_hash_key_and_weekdays(spark):
    df = spark.createDataFrame([(7, 1541289600), (None, 1541289600)], "s long, t long").withColumn(
        "t", F.timestamp_seconds("t")
    )
    keys = [r[0] for r in df.select(hash_key("s", "t")).collect()]
    assert keys == ["93256ceca7165604d798212fa0d846eb", None]
    parts = df.select(*calendar_parts("t", "sunday1")).first()
    assert (parts["hour"], parts["day"], parts["week"], parts["weekday"]) == (0, 4, 44, 1)
    with pytest.raises(ValueError):
        weekday_number("t", "saturday9")


def test_scan_csv_typed(spark, scratch):
    path = f"{scratch}/typed.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,b\n1,2.5\nx,3\n")
    rows = files.scan_csv_typed(spark, path, spark.createDataFrame([], "a int, b double").schema).collect()
    assert sorted((r["a"] is None, r["b"]) for r in rows) == [(False, 2.5), (True, 3.0)]


def test_equal_rows_are_brought_together_before_they_are_grouped(spark):
    from cadence.plans.audits import duplicate_log_lines
    from cadence.plans.reports import artist_play_counts, daily_active_listeners, plays_by_hour_and_level, session_summary, top_songs
    from cadence.schemas import LISTEN_LOG

    log = spark.createDataFrame([], LISTEN_LOG)
    for report in (duplicate_log_lines(log), artist_play_counts(log), daily_active_listeners(log), top_songs(log), plays_by_hour_and_level(log), session_summary(log)):
        plan = report._jdf.queryExecution().sparkPlan().toString()
        first = plan.rindex("Aggregate")  # the lowest one in the plan
        assert "Exchange" in plan[first:] or "Repartition" in plan[first:]


def test_equal_rows_with_signed_zeros_count_once(spark):
    from cadence.operators.relational import equal_rows_together

    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (1, float("nan")), (1, float("nan")), (None, None), (None, None)], "a int, b double")
    assert equal_rows_together(rows).distinct().count() == 3


def test_partitions_of_equal_rows_grow_in_number_with_the_data(spark):
    from cadence.operators.relational import equal_rows_together

    small, large = (equal_rows_together(spark.range(0, 1000, 1, splits)) for splits in (2, 20))
    # Above 200 partitions, a task holds its whole split in memory to sort it.
    assert (small.rdd.getNumPartitions(), large.rdd.getNumPartitions()) == (32, 200)
    assert large.distinct().count() == 1000


def test_plays_by_hour_of_a_log_in_many_splits_are_written_unsorted(spark):
    import re

    from cadence.plans.reports import plays_by_hour_and_level
    from cadence.schemas import LISTEN_LOG

    log = spark.range(0, 20, 1, 20).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in LISTEN_LOG])
    plan = plays_by_hour_and_level(log)._jdf.queryExecution().optimizedPlan().toString()
    assert max(int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)) == 200
