WITH songs AS (
  SELECT song_id, arg_min_null(title, song_file) AS title, arg_min_null(artist_id, song_file) AS artist_id,
         arg_min_null(duration, song_file) AS duration
  FROM song_records WHERE record_no = 0 GROUP BY song_id
), artists AS (
  SELECT artist_id, arg_min_null(artist_name, song_file) AS name
  FROM song_records WHERE record_no = 0 GROUP BY artist_id
), lookup AS (
  SELECT s.title, a.name, s.duration, min(struct_pack(song_id := s.song_id, artist_id := s.artist_id)) AS ids
  FROM songs s JOIN artists a ON a.artist_id = s.artist_id
  GROUP BY s.title, a.name, s.duration
), plays AS (
  SELECT * FROM listen_log WHERE page = 'NextSong'
), fact AS (
  SELECT date_trunc('month', make_timestamp(p.ts * 1000)) AS m, l.ids.artist_id AS artist_id, l.ids.song_id AS song_id,
         CASE WHEN regexp_full_match(trim(p.userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.userId, ' ') AS INTEGER) END AS user_id
  FROM plays p LEFT JOIN lookup l ON l.title = p.song AND l.name = p.artist AND l.duration = p.length
), totals AS (
  SELECT grouping(m, artist_id, song_id) AS level, m, artist_id, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM fact GROUP BY ROLLUP (m, artist_id, song_id) HAVING count(*) > 0
)
SELECT CASE level WHEN 7 THEN 'all' WHEN 3 THEN 'month' WHEN 1 THEN 'artist' ELSE 'song' END AS grain,
       CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, t.artist_id, t.song_id,
       a.name AS artist_name, s.title, plays, listeners
FROM totals t LEFT JOIN artists a ON a.artist_id = t.artist_id LEFT JOIN songs s ON s.song_id = t.song_id
