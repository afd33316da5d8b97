SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays
FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
GROUP BY 1, 2
