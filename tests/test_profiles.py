"""The four load profiles on the micro fixture: same input, different star schemas."""

from pyspark.sql import functions as F

from cadence.plans import serving, star
from cadence.operators.relational import average_plays_per_user
from tests import fixtures


def _counts(df):
    return df.count(), df.where(F.col("song_id").isNotNull()).count()


def test_fact_rows_per_profile(spark):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    lake = star.fact_lake(log, star.songs_distinct(cat), star.artists_distinct(cat))
    warehouse = star.fact_warehouse(log, cat)
    refresh = star.fact_refresh(log, cat)
    upsert = star.fact_upsert(log, star.songs_first(cat), star.artists_first(cat))
    assert _counts(lake) == (7, 7)
    assert _counts(warehouse) == (8, 8)
    assert _counts(refresh) == (6, 4)
    assert _counts(upsert) == (5, 2)


def test_dimension_rows_per_profile(spark):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    assert star.songs_distinct(cat).count() == 3
    assert star.songs_first(cat).count() == 3
    assert star.artists_distinct(cat).count() == 3
    assert star.artists_first(cat).count() == 2
    assert star.users_distinct(log).count() == 3
    assert star.users_current(log).count() == 2
    assert star.time_dim(log, "millis").count() == 4
    assert star.time_dim(log, "seconds").count() == 3
    assert star.time_dim(log, "nanos").count() == 4
    assert star.time_dim_from_fact(star.fact_refresh(log, cat)).count() == 6


def test_weekday_conventions(spark):
    log = fixtures.log(spark)
    first = 1541289600250  # Sunday 2018-11-04, UTC
    assert star.time_dim(log, "millis").where(F.col("start_time") == first).first()["weekday"] == 1
    secs = star.time_dim(log, "seconds").orderBy("start_time").first()
    assert secs["weekday"] == 0
    assert star.time_dim(log, "nanos").where(F.col("start_time") == first * 1_000_000).first()["weekday"] == 6
    cat = fixtures.catalog(spark)
    t = star.time_dim_from_fact(star.fact_refresh(log, cat)).orderBy("start_time").first()
    assert t["weekday"] == "0" and t["month"] == "11"


def test_new_year_eve_is_iso_week_one(spark):
    row = star.time_dim(fixtures.log(spark), "millis").where(F.col("start_time") == 1546214400000).first()
    assert (row["week"], row["month"], row["year"]) == (1, 12, 2018)


def test_upsert_profile_details(spark):
    cat, log = fixtures.catalog(spark), fixtures.log(spark)
    users = {r["user_id"]: r["level"] for r in star.users_current(log).collect()}
    assert users[1] == "paid"
    ar1 = star.artists_first(cat).where(F.col("artist_id") == "AR1").first()
    assert ar1["location"] == "Oslo"
    fact = star.fact_upsert(log, star.songs_first(cat), star.artists_first(cat))
    assert average_plays_per_user(fact).first()[0] == 2.5
    assert sorted(r[0] for r in fact.select("songplay_id").collect()) == [1, 2, 3, 4, 5]


def test_refresh_hashed_ids_repeat_by_design(spark):
    fact = star.fact_refresh(fixtures.log(spark), fixtures.catalog(spark))
    ids = [r[0] for r in fact.select("songplay_id").collect()]
    assert len(ids) == 6 and len(set(ids)) == 3
    first_two = fact.where(F.col("start_time") == F.timestamp_seconds(F.lit(1541289600)))
    assert {r[0] for r in first_two.select("songplay_id").collect()} == {"93256ceca7165604d798212fa0d846eb"}


def test_serving_tables_on_fixture(spark):
    extract = serving.event_extract(fixtures.csv_rows(spark), keep_position=True)
    assert extract.count() == 5
    info = serving.play_information(extract)
    assert info.count() == 4
    assert serving.user_plays(extract).count() == 4
    assert serving.songs_played(extract).count() == 4
    params = info.sparkSession.createDataFrame([(9, 0)], "session_id int, item_in_session int")
    hit = serving.lookup_session_item(info, params)
    assert [r["song"] for r in hit.collect()] == ["Dusk"]
