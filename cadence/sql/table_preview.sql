SELECT ts, sessionId, itemInSession, userId, song, artist, length
FROM listen_log WHERE page = 'NextSong'
ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST, log_file NULLS FIRST
LIMIT 20
