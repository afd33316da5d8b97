WITH t AS (
  SELECT csv_file, line_no,
         regexp_full_match(userId, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(userId, ' ') AS INTEGER) IS NOT NULL AS u_ok,
         regexp_full_match(sessionId, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(sessionId, ' ') AS INTEGER) IS NOT NULL AS s_ok,
         regexp_full_match(itemInSession, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(itemInSession, ' ') AS INTEGER) IS NOT NULL AS i_ok,
         regexp_full_match(length, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') AND TRY_CAST(trim(length, ' ') AS DECIMAL(18,5)) IS NOT NULL AS l_ok
  FROM event_csv_rows WHERE artist <> ''
)
SELECT csv_file, line_no, 'play_information' AS target,
       CASE WHEN NOT coalesce(s_ok, false) THEN 'sessionId' WHEN NOT coalesce(i_ok, false) THEN 'itemInSession' ELSE 'length' END AS reason
FROM t WHERE NOT (coalesce(s_ok, false) AND coalesce(i_ok, false) AND coalesce(l_ok, false))
UNION ALL
SELECT csv_file, line_no, 'user_plays',
       CASE WHEN NOT coalesce(u_ok, false) THEN 'userId' WHEN NOT coalesce(s_ok, false) THEN 'sessionId' ELSE 'itemInSession' END
FROM t WHERE NOT (coalesce(u_ok, false) AND coalesce(s_ok, false) AND coalesce(i_ok, false))
UNION ALL
SELECT csv_file, line_no, 'songs_played', 'userId' FROM t WHERE NOT coalesce(u_ok, false)
