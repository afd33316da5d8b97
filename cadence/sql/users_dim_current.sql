WITH plays AS (
  SELECT TRY_CAST(trim(userId, ' ') AS BIGINT) AS user_id, *
  FROM listen_log
  WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(userId, ' ') AS BIGINT) IS NOT NULL
)
SELECT user_id,
       arg_min_null(firstName, struct_pack(arrived_at, log_file, ts, itemInSession, firstName, lastName, gender, level)) AS first_name,
       arg_min_null(lastName, struct_pack(arrived_at, log_file, ts, itemInSession, firstName, lastName, gender, level)) AS last_name,
       arg_min_null(gender, struct_pack(arrived_at, log_file, ts, itemInSession, firstName, lastName, gender, level)) AS gender,
       arg_max_null(level, struct_pack(arrived_at, log_file, ts, itemInSession, level)) AS level
FROM plays GROUP BY user_id
