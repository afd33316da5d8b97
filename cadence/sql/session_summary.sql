SELECT sessionId AS session_id,
       min(CASE WHEN regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId, ' ') AS BIGINT) END) AS user_id,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS distinct_songs,
       make_timestamp(min(ts) * 1000) AS first_ts,
       make_timestamp(max(ts) * 1000) AS last_ts
FROM (SELECT DISTINCT * FROM listen_log WHERE sessionId IS NOT NULL)
GROUP BY sessionId
