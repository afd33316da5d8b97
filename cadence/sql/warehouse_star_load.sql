SELECT CAST(NULL AS BIGINT) AS songplay_id,
       make_timestamp(floor(p.ts / 1000)::BIGINT * 1000000) AS start_time,
       CASE WHEN regexp_full_match(trim(p.userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.userId, ' ') AS INTEGER) END AS user_id,
       p.level, r.song_id, r.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_log p JOIN song_records r ON r.title = p.song
WHERE p.page = 'NextSong'
