SELECT ts AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(week(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM listen_log WHERE page = 'NextSong')
