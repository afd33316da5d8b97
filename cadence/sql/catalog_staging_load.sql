SELECT CAST(num_songs AS INTEGER) AS num_songs, CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max([i FOR i IN range(0, length(artist_id) + 1) IF strlen(left(artist_id, i)) <= 256])) END AS artist_id,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max([i FOR i IN range(0, length(artist_location) + 1) IF strlen(left(artist_location, i)) <= 256])) END AS artist_location, CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max([i FOR i IN range(0, length(artist_name) + 1) IF strlen(left(artist_name, i)) <= 256])) END AS artist_name, CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max([i FOR i IN range(0, length(song_id) + 1) IF strlen(left(song_id, i)) <= 256])) END AS song_id, CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max([i FOR i IN range(0, length(title) + 1) IF strlen(left(title, i)) <= 256])) END AS title,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_records
