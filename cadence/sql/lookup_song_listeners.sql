WITH t AS (
  SELECT csv_file, line_no, song, firstName, lastName,
         CASE WHEN regexp_full_match(userId, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END AS user_id
  FROM event_csv_rows WHERE artist <> ''
), sp AS (
  SELECT song, user_id, arg_max_null(firstName, struct_pack(csv_file, line_no)) AS firstname,
         arg_max_null(lastName, struct_pack(csv_file, line_no)) AS lastname
  FROM t WHERE user_id IS NOT NULL GROUP BY song, user_id
), s AS (
  SELECT song FROM sp GROUP BY song ORDER BY count(*) DESC, song LIMIT 1
)
SELECT user_id, firstname, lastname FROM sp JOIN s USING (song) ORDER BY user_id
