WITH plays AS (
  SELECT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, *
  FROM listen_log
  WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(userId, ' ') AS BIGINT) IS NOT NULL
), agg AS (
  SELECT user_id,
         arg_min_null(struct_pack(firstName, lastName, gender),
                      struct_pack(arrived_at, log_file, ts, itemInSession, firstName, lastName, gender, level)) AS f,
         arg_max_null(level, struct_pack(arrived_at, log_file, ts, itemInSession, level)) AS last_level
  FROM plays GROUP BY user_id
)
SELECT coalesce(k.user_id, a.user_id) AS user_id,
       CASE WHEN k.user_id IS NOT NULL THEN k.first_name ELSE a.f.firstName END AS first_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.last_name ELSE a.f.lastName END AS last_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.gender ELSE a.f.gender END AS gender,
       CASE WHEN a.user_id IS NOT NULL THEN a.last_level ELSE k.level END AS level
FROM known_users k FULL OUTER JOIN agg a ON a.user_id = k.user_id
