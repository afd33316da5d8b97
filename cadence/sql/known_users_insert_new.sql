WITH plays AS (
  SELECT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, *
  FROM listen_log
  WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(userId, ' ') AS BIGINT) IS NOT NULL
), firsts AS (
  SELECT user_id, arg_min_null(struct_pack(firstName, lastName, gender, level),
         struct_pack(arrived_at, log_file, ts, itemInSession, firstName, lastName, gender, level)) AS r
  FROM plays GROUP BY user_id
)
SELECT user_id, first_name, last_name, gender, level FROM known_users
UNION ALL
SELECT f.user_id, f.r.firstName, f.r.lastName, f.r.gender, f.r.level FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM known_users k WHERE k.user_id = f.user_id)
