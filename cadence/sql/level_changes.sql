WITH plays AS (
  SELECT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, ts, sessionId, itemInSession, level
  FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
  WHERE regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(userId, ' ') AS BIGINT) IS NOT NULL
), ordered AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST) AS prev
  FROM plays
)
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM ordered WHERE prev IS NOT NULL AND prev <> level
