WITH t AS (
  SELECT csv_file, line_no, artist, song, firstName, lastName,
         CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(sessionId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(sessionId, ' ') AS INTEGER) END AS session_id,
         CASE WHEN regexp_full_match(itemInSession, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(itemInSession, ' ') AS INTEGER) END AS item_in_session
  FROM event_csv_rows WHERE artist <> ''
), up AS (
  SELECT user_id, session_id, item_in_session,
         arg_max_null(artist, struct_pack(csv_file, line_no)) AS artist, arg_max_null(song, struct_pack(csv_file, line_no)) AS song,
         arg_max_null(firstName, struct_pack(csv_file, line_no)) AS firstname, arg_max_null(lastName, struct_pack(csv_file, line_no)) AS lastname
  FROM t WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
  GROUP BY user_id, session_id, item_in_session
), k AS (
  SELECT user_id, session_id FROM up GROUP BY user_id, session_id ORDER BY count(*) DESC, user_id, session_id LIMIT 1
)
SELECT item_in_session, artist, song, firstname, lastname FROM up JOIN k USING (user_id, session_id)
ORDER BY item_in_session
