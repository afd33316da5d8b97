WITH events AS (
  SELECT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, sessionId, ts FROM listen_log
  WHERE sessionId IS NOT NULL AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
), sessions AS (
  SELECT user_id, sessionId, min(ts) AS start, max(ts) AS stop FROM events WHERE user_id IS NOT NULL GROUP BY ALL
), idle AS (
  SELECT user_id, greatest(start - max(stop) OVER (
    PARTITION BY user_id ORDER BY start, stop DESC, sessionId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gap,
    row_number() OVER (PARTITION BY user_id ORDER BY start, stop DESC, sessionId) AS turn
  FROM sessions
), sorted AS (
  SELECT user_id, list_sort(list(gap) FILTER (WHERE turn > 1)) AS gaps, count(*) AS sessions FROM idle GROUP BY user_id
)
SELECT user_id, sessions, gaps[1] AS min_idle_ms, gaps[(sessions - 1 + 1) // 2] AS median_idle_ms,
       gaps[(9 * (sessions - 1) + 9) // 10] AS p90_idle_ms, gaps[sessions - 1] AS max_idle_ms, list_avg(gaps) AS mean_idle_ms
FROM sorted
