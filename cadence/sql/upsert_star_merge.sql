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
)
SELECT row_number() OVER (ORDER BY p.arrived_at NULLS FIRST, p.log_file NULLS FIRST, p.ts NULLS FIRST, p.itemInSession NULLS FIRST, p.sessionId NULLS FIRST, p.userId NULLS FIRST, p.song NULLS FIRST, p.artist NULLS FIRST, p.length NULLS FIRST, p.level NULLS FIRST, p.firstName NULLS FIRST, p.lastName NULLS FIRST, p.gender NULLS FIRST, p.location NULLS FIRST, p.userAgent NULLS FIRST, p.auth NULLS FIRST, p.method NULLS FIRST, p.page NULLS FIRST, p.registration NULLS FIRST, p.status NULLS FIRST) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(trim(p.userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.userId, ' ') AS INTEGER) END AS user_id,
       p.level, l.ids.song_id AS song_id, l.ids.artist_id AS artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN lookup l ON l.title = p.song AND l.name = p.artist AND l.duration = p.length
