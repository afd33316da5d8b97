WITH t AS (
  SELECT csv_file, line_no, artist, song,
         CASE WHEN regexp_full_match(sessionId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(sessionId, ' ') AS INTEGER) END AS session_id,
         CASE WHEN regexp_full_match(itemInSession, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(itemInSession, ' ') AS INTEGER) END AS item_in_session,
         CASE WHEN regexp_full_match(length, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') THEN TRY_CAST(trim(length, ' ') AS DECIMAL(18,5)) END AS length
  FROM event_csv_rows WHERE artist <> ''
), info AS (
  SELECT session_id, item_in_session, arg_max_null(artist, struct_pack(csv_file, line_no)) AS artist,
         arg_max_null(song, struct_pack(csv_file, line_no)) AS song, arg_max_null(length, struct_pack(csv_file, line_no)) AS length
  FROM t WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL AND length IS NOT NULL
  GROUP BY session_id, item_in_session
), s AS (
  SELECT session_id FROM info GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1
)
SELECT i.* FROM info i JOIN s USING (session_id)
WHERE i.item_in_session = (SELECT min(item_in_session) FROM info JOIN s USING (session_id))
