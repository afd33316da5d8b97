WITH active AS (
  SELECT DISTINCT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id,
         CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start
  FROM listen_log
  WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(userId, ' ') AS BIGINT) IS NOT NULL
)
SELECT a.week_start, count(*) AS active_listeners,
       CASE WHEN a.week_start < (SELECT max(week_start) FROM active) THEN count(b.user_id) END AS retained_next_week,
       CASE WHEN a.week_start < (SELECT max(week_start) FROM active) THEN count(b.user_id) / count(*) END AS retention
FROM active a LEFT JOIN active b ON b.user_id = a.user_id AND b.week_start = a.week_start + INTERVAL 7 DAY
GROUP BY a.week_start
