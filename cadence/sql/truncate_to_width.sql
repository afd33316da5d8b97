SELECT song_file, record_no,
  CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max([i FOR i IN range(0, length(title) + 1) IF strlen(left(title, i)) <= 256])) END AS title,
  CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max([i FOR i IN range(0, length(artist_name) + 1) IF strlen(left(artist_name, i)) <= 256])) END AS artist_name,
  CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max([i FOR i IN range(0, length(artist_location) + 1) IF strlen(left(artist_location, i)) <= 256])) END AS artist_location
FROM song_records
