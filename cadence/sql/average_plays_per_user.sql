SELECT round(avg(plays), 2) AS average_song_plays
FROM (
  SELECT user_id, count(*) AS plays
  FROM (
    SELECT CASE WHEN regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END AS user_id
    FROM listen_log WHERE page = 'NextSong'
  )
  GROUP BY user_id
)
