WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
fact AS (
  SELECT p.ts FROM plays p LEFT JOIN song_records r
    ON r.title = p.song AND r.artist_name = p.artist AND trunc(r.duration) = trunc(p.length)
), counts AS (
  SELECT 'songplays' AS table_name, (SELECT count(*) FROM fact) AS row_count
  UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays))
  UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records))
  UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records))
  UNION ALL SELECT 'time', (SELECT count(*) FROM fact)
)
SELECT table_name, row_count, row_count >= 1 AS passed FROM counts
