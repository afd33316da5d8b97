SELECT song_file, r.*
FROM (
  SELECT song_file, arg_min_null(struct_pack(record_no, num_songs, artist_id, artist_latitude, artist_longitude,
         artist_location, artist_name, song_id, title, duration, year), record_no) AS r
  FROM song_records GROUP BY song_file
)
