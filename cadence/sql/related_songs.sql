WITH heard AS (
    SELECT DISTINCT sessionId, song, artist FROM listen_log
    WHERE page = 'NextSong' AND sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), pairs AS (
    SELECT a.song, a.artist, b.song AS related_song, b.artist AS related_artist, count(*) AS sessions
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song, a.artist) <> (b.song, b.artist)
    GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, related_song, related_artist) AS rank FROM pairs
)
SELECT song, artist, CAST(rank AS INTEGER) AS rank, related_song, related_artist, sessions FROM ranked WHERE rank <= 10
