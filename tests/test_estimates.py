"""Estimates against exact brute-force answers computed by DuckDB, within their stated
tolerances; and the schema-creation job against the tables it must create."""

import math

from cadence import entrypoints
from cadence.plans import reports
from tests.compare import data_dir, duckdb_rows

KNOWN_PLAYS = """
  FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
"""


def test_approx_listeners_within_five_percent(spark):
    folder = data_dir("sf0.01")
    rows = entrypoints.approx_listeners_per_song(spark, folder).collect()
    got = {(r["song"], r["artist"]): r["listeners"] for r in rows}
    _, exact = duckdb_rows(
        "SELECT song, artist, count(DISTINCT TRY_CAST(trim(userId, ' ') AS BIGINT))" + KNOWN_PLAYS + "GROUP BY 1, 2",
        folder,
    )
    assert len(got) == len(exact)
    for song, artist, n in exact:
        assert abs(got[(song, artist)] - n) <= 0.05 * n


def test_approx_session_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    rows = entrypoints.approx_session_length_quantiles(spark, folder).collect()
    got = {(r["level"], r["q"]): r["plays"] for r in rows}
    _, rows = duckdb_rows(
        "SELECT level, count(*) AS n FROM listen_log WHERE page = 'NextSong' AND sessionId IS NOT NULL "
        "GROUP BY sessionId, level", folder)
    by_level = {}
    for level, n in rows:
        by_level.setdefault(level, []).append(n)
    assert {level for level, _ in got} == set(by_level)
    for (level, q), v in got.items():
        values = sorted(by_level[level])
        count = len(values)
        target = math.ceil(q * count)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, (level, q, v)
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * count)


def test_approx_top_songs_keeps_every_heavy_hitter(spark):
    folder = data_dir("sf0.01")
    got = {(r["song"], r["artist"]): r["plays"] for r in entrypoints.approx_top_songs(spark, folder).collect()}
    _, counts = duckdb_rows(
        "SELECT song, artist, count(*) FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2", folder
    )
    total = sum(c for _, _, c in counts)
    exact = {(s, a): c for s, a, c in counts}
    for key, c in exact.items():
        if c >= 0.005 * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.004 * total
        assert abs(est - exact[key]) <= 0.01 * exact[key]


def test_star_schema_create_makes_seven_typed_tables(spark):
    folder = data_dir("sf0.001")
    described = {r["table_name"]: r for r in entrypoints.star_schema_create(spark, folder).collect()}
    assert set(described) == {"staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}
    _, n_log = duckdb_rows("SELECT count(*) FROM listen_log", folder)
    _, n_cat = duckdb_rows("SELECT count(*) FROM song_records", folder)
    assert described["staging_events"]["row_count"] == n_log[0][0]
    assert described["staging_songs"]["row_count"] == n_cat[0][0]
    assert all(described[t]["row_count"] == 0 for t in ("songplays", "users", "songs", "artists", "time"))
    assert "`registration` float" in described["staging_events"]["columns"]


def test_small_groups_of_listeners_are_estimated_closely(spark):
    plays = spark.range(20_000).selectExpr("id AS song_no", "explode(sequence(0L, 1 + id % 18)) AS k").selectExpr(
        "concat('s', song_no) AS song", "'a' AS artist", "'NextSong' AS page", "cast(song_no * 31 + k * 7919 AS string) AS userId")
    found = reports.approx_listeners_per_song(plays).selectExpr("listeners", "2 + cast(substring(song, 2) AS long) % 18 AS exact")
    assert found.count() == 20_000
    assert found.where("abs(listeners - exact) > 0.05 * exact").count() == 0


def test_session_gaps_by_hand(spark):
    # Listener 1: sessions 0-10, 15-20, 12-13 (inside nothing) and 18-30; listener 2: one session.
    rows = [("1", 1, 0), ("1", 1, 10), (" 1", 2, 15), ("1", 2, 20), ("1", 3, 12), ("1", 3, 13), ("1", 4, 18), ("1", 4, 30),
            ("2", 5, 7), ("", 6, 1), ("1", None, 99)]
    log = spark.createDataFrame(rows, "userId string, sessionId long, ts long")
    got = {r["user_id"]: tuple(r)[1:] for r in reports.session_gaps(log).collect()}
    assert got == {1: (4, 0, 2, 2, 2, 4 / 3), 2: (1, None, None, None, None, None)}
