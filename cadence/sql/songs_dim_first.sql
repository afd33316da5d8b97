SELECT song_id,
       arg_min_null(title, song_file) AS title, arg_min_null(artist_id, song_file) AS artist_id,
       arg_min_null(year, song_file) AS year, arg_min_null(duration, song_file) AS duration
FROM song_records WHERE record_no = 0
GROUP BY song_id
