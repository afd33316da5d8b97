WITH plays AS (
  SELECT row_number() OVER () AS pid, song, artist, length FROM listen_log WHERE page = 'NextSong'
), artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude FROM song_records
), songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
), lake AS (
  SELECT p.pid, s.song_id FROM plays p
  JOIN artists a ON a.name = p.artist
  JOIN songs s ON s.artist_id = a.artist_id AND s.title = p.song
), warehouse AS (
  SELECT p.pid, r.song_id FROM plays p JOIN song_records r ON r.title = p.song
), refresh AS (
  SELECT p.pid, r.song_id FROM plays p LEFT JOIN song_records r
    ON r.title = p.song AND r.artist_name = p.artist AND trunc(r.duration) = trunc(p.length)
), fsongs AS (
  SELECT song_id, arg_min_null(title, song_file) AS title, arg_min_null(artist_id, song_file) AS artist_id,
         arg_min_null(duration, song_file) AS duration
  FROM song_records WHERE record_no = 0 GROUP BY song_id
), fartists AS (
  SELECT artist_id, arg_min_null(artist_name, song_file) AS name FROM song_records WHERE record_no = 0 GROUP BY artist_id
), lookup AS (
  SELECT DISTINCT s.title, a.name, s.duration FROM fsongs s JOIN fartists a ON a.artist_id = s.artist_id
), upsert AS (
  SELECT p.pid, CASE WHEN l.title IS NOT NULL THEN 'x' END AS song_id FROM plays p
  LEFT JOIN lookup l ON l.title = p.song AND l.name = p.artist AND l.duration = p.length
)
SELECT 'lake' AS rule, (SELECT count(*) FROM plays) AS plays,
       (SELECT count(DISTINCT pid) FROM lake WHERE song_id IS NOT NULL) AS matched_plays, (SELECT count(*) FROM lake) AS fact_rows
UNION ALL
SELECT 'warehouse', (SELECT count(*) FROM plays),
       (SELECT count(DISTINCT pid) FROM warehouse WHERE song_id IS NOT NULL), (SELECT count(*) FROM warehouse)
UNION ALL
SELECT 'refresh', (SELECT count(*) FROM plays),
       (SELECT count(DISTINCT pid) FROM refresh WHERE song_id IS NOT NULL), (SELECT count(*) FROM refresh)
UNION ALL
SELECT 'upsert', (SELECT count(*) FROM plays),
       (SELECT count(DISTINCT pid) FROM upsert WHERE song_id IS NOT NULL), (SELECT count(*) FROM upsert)
