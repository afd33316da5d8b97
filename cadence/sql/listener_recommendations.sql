WITH plays AS (
    SELECT * FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
), heard AS (
    SELECT DISTINCT sessionId, song, artist FROM plays WHERE sessionId IS NOT NULL
), pairs AS (
    SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song, a.artist) <> (b.song, b.artist)
    GROUP BY ALL HAVING count(*) >= 2
), related AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) <= 10
), known AS (
    SELECT DISTINCT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, song, artist FROM plays
    WHERE regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
), offered AS (
    SELECT k.user_id, r.other_song AS song, r.other_artist AS artist, CAST(sum(r.sessions) AS BIGINT) AS score
    FROM known k JOIN related r ON r.song = k.song AND r.artist = k.artist GROUP BY ALL
), ranked AS (
    SELECT o.*, row_number() OVER (PARTITION BY o.user_id ORDER BY score DESC, o.song, o.artist) AS rank
    FROM offered o ANTI JOIN known k ON k.user_id = o.user_id AND k.song = o.song AND k.artist = o.artist
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, song, artist, score FROM ranked WHERE rank <= 10
