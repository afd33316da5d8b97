SELECT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, sessionId, itemInSession, ts, song, artist, length, level
FROM listen_log
WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(userId, ' ') AS BIGINT) IS NOT NULL
