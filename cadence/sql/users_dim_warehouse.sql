SELECT DISTINCT TRY_CAST(trim(userId, ' ') AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(userId, ' ') AS INTEGER) IS NOT NULL
