WITH plays AS (
  SELECT *, make_timestamp(floor(ts / 1000)::BIGINT * 1000000) AS start_time FROM listen_log WHERE page = 'NextSong'
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time,
       CASE WHEN regexp_full_match(trim(p.userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.userId, ' ') AS INTEGER) END AS user_id,
       p.level, r.song_id, r.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_records r
  ON r.title = p.song AND r.artist_name = p.artist AND trunc(r.duration) = trunc(p.length)
