SELECT 'song_records' AS table_name, 'song_file' AS column_name, count(*) FILTER (WHERE strlen(song_file) > 256) AS too_wide, CAST(max(strlen(song_file)) AS INTEGER) AS max_bytes FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_id' AS column_name, count(*) FILTER (WHERE strlen(artist_id) > 256) AS too_wide, CAST(max(strlen(artist_id)) AS INTEGER) AS max_bytes FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_location' AS column_name, count(*) FILTER (WHERE strlen(artist_location) > 256) AS too_wide, CAST(max(strlen(artist_location)) AS INTEGER) AS max_bytes FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'artist_name' AS column_name, count(*) FILTER (WHERE strlen(artist_name) > 256) AS too_wide, CAST(max(strlen(artist_name)) AS INTEGER) AS max_bytes FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE strlen(song_id) > 256) AS too_wide, CAST(max(strlen(song_id)) AS INTEGER) AS max_bytes FROM song_records
UNION ALL
SELECT 'song_records' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE strlen(title) > 256) AS too_wide, CAST(max(strlen(title)) AS INTEGER) AS max_bytes FROM song_records
UNION ALL
SELECT 'listen_log' AS table_name, 'log_file' AS column_name, count(*) FILTER (WHERE strlen(log_file) > 256) AS too_wide, CAST(max(strlen(log_file)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'artist' AS column_name, count(*) FILTER (WHERE strlen(artist) > 256) AS too_wide, CAST(max(strlen(artist)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'auth' AS column_name, count(*) FILTER (WHERE strlen(auth) > 256) AS too_wide, CAST(max(strlen(auth)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'firstName' AS column_name, count(*) FILTER (WHERE strlen(firstName) > 256) AS too_wide, CAST(max(strlen(firstName)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE strlen(gender) > 256) AS too_wide, CAST(max(strlen(gender)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'lastName' AS column_name, count(*) FILTER (WHERE strlen(lastName) > 256) AS too_wide, CAST(max(strlen(lastName)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'level' AS column_name, count(*) FILTER (WHERE strlen(level) > 256) AS too_wide, CAST(max(strlen(level)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE strlen(location) > 256) AS too_wide, CAST(max(strlen(location)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'method' AS column_name, count(*) FILTER (WHERE strlen(method) > 256) AS too_wide, CAST(max(strlen(method)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'page' AS column_name, count(*) FILTER (WHERE strlen(page) > 256) AS too_wide, CAST(max(strlen(page)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'song' AS column_name, count(*) FILTER (WHERE strlen(song) > 256) AS too_wide, CAST(max(strlen(song)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userAgent' AS column_name, count(*) FILTER (WHERE strlen(userAgent) > 256) AS too_wide, CAST(max(strlen(userAgent)) AS INTEGER) AS max_bytes FROM listen_log
UNION ALL
SELECT 'listen_log' AS table_name, 'userId' AS column_name, count(*) FILTER (WHERE strlen(userId) > 256) AS too_wide, CAST(max(strlen(userId)) AS INTEGER) AS max_bytes FROM listen_log
