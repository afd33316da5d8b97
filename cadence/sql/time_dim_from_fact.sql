WITH plays AS (
  SELECT *, make_timestamp(floor(ts / 1000)::BIGINT * 1000000) AS start_time FROM listen_log WHERE page = 'NextSong'
), fact AS (
  SELECT p.start_time
  FROM plays p LEFT JOIN song_records r
    ON r.title = p.song AND r.artist_name = p.artist AND trunc(r.duration) = trunc(p.length)
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM fact
