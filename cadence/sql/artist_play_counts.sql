SELECT artist, count(*) AS plays,
       count(DISTINCT CASE WHEN regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId, ' ') AS BIGINT) END) AS listeners
FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
GROUP BY artist
