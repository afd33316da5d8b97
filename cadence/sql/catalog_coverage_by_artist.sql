WITH fsongs AS (
  SELECT song_id, arg_min_null(title, song_file) AS title, arg_min_null(artist_id, song_file) AS artist_id,
         arg_min_null(duration, song_file) AS duration
  FROM song_records WHERE record_no = 0 GROUP BY song_id
), fartists AS (
  SELECT artist_id, arg_min_null(artist_name, song_file) AS name FROM song_records WHERE record_no = 0 GROUP BY artist_id
), lookup AS (
  SELECT DISTINCT s.title, a.name, s.duration FROM fsongs s JOIN fartists a ON a.artist_id = s.artist_id
)
SELECT p.artist, count(*) AS plays,
       avg(CASE WHEN (p.artist, p.song) IN (
             SELECT (a.artist_name, s.title) FROM song_records a JOIN song_records s USING (artist_id)) THEN 1.0 ELSE 0.0 END) AS lake,
       avg(CASE WHEN p.song IN (SELECT title FROM song_records) THEN 1.0 ELSE 0.0 END) AS warehouse,
       avg(CASE WHEN (p.song, p.artist, trunc(p.length)) IN (
             SELECT (title, artist_name, trunc(duration)) FROM song_records) THEN 1.0 ELSE 0.0 END) AS refresh,
       avg(CASE WHEN (p.song, p.artist, p.length) IN (SELECT (title, name, duration) FROM lookup) THEN 1.0 ELSE 0.0 END) AS upsert
FROM listen_log p WHERE p.page = 'NextSong' GROUP BY p.artist
