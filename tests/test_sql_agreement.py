"""Every query with DuckDB SQL of its own returns the same rows as that SQL over the same tables."""

import pytest

from cadence import entrypoints, sql
from tests.compare import data_dir, diff, duckdb_rows, multiset

NAMES = sql.available()
# Queries whose results are most sensitive to nulls, repeated rows and repeated keys.
ODD_NAMES = [
    "users_dim_current", "known_users_level_upsert", "known_users_insert_new", "level_changes",
    "session_summary", "unmatched_plays", "top_songs_by_plays", "upsert_star_merge", "hourly_refresh_load",
    "play_information", "extract_rejects", "event_staging_load", "catalog_conflicts", "duplicate_log_lines",
    "catalog_coverage_by_artist", "star_play_report",
]


def _check(spark, name, folder):
    df = getattr(entrypoints, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(sql.load(name), folder)
    assert df.columns == cols
    assert multiset(rows) == multiset(ref), diff(rows, ref)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, name):
    _check(spark, name, data_dir("sf0.001"))


def test_average_plays_per_user_shortcut_equals_full_fact(spark):
    folder = data_dir("sf0.001")
    fast = entrypoints.average_plays_per_user(spark, folder).first()[0]
    full = entrypoints.average_plays_per_user_from_fact(spark, folder).first()[0]
    assert fast == full


def test_lake_fact_without_its_arbitrary_ids(spark):
    folder = data_dir("sf0.001")
    fact = entrypoints.lake_star_build(spark, folder)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    sql_text = """
    WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
    artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude
                FROM song_records),
    songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
    SELECT p.ts AS start_time, p.userId AS user_id, s.song_id, a.artist_id, p.sessionId AS session_id, p.location,
           p.userAgent AS user_agent, CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
           CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
    FROM plays p JOIN artists a ON a.name = p.artist JOIN songs s ON s.artist_id = a.artist_id AND s.title = p.song
    """
    rows = [tuple(r) for r in fact.drop("songplay_id").collect()]
    _, ref = duckdb_rows(sql_text, folder)
    assert multiset(rows) == multiset(ref), diff(rows, ref)
