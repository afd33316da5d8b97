SELECT artist_id, r.artist_name AS name, r.artist_location AS location,
       CASE WHEN isnan(r.artist_latitude) THEN NULL ELSE r.artist_latitude END AS latitude,
       CASE WHEN isnan(r.artist_longitude) THEN NULL ELSE r.artist_longitude END AS longitude
FROM (
  SELECT artist_id, arg_min_null(struct_pack(artist_name, artist_location, artist_latitude, artist_longitude), song_file) AS r
  FROM song_records WHERE record_no = 0
  GROUP BY artist_id
)
