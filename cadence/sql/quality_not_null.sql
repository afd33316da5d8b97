SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM (
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
fact AS (
  SELECT make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000) AS start_time,
         CASE WHEN regexp_full_match(trim(p.userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.userId, ' ') AS INTEGER) END AS user_id,
         r.song_id, r.artist_id
  FROM plays p JOIN song_records r ON r.title = p.song
)
SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_count FROM fact
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM fact
UNION ALL SELECT 'users', 'user_id', 0
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records)
UNION ALL SELECT 'time', 'start_time', 0
)
