SELECT 'song' AS kind, song_id AS id, count(*) AS versions, sum(n)::BIGINT AS records
FROM (SELECT song_id, title, artist_id, year, duration, count(*) AS n FROM song_records GROUP BY ALL)
GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artist', artist_id, count(*), sum(n)::BIGINT
FROM (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n FROM song_records GROUP BY ALL)
GROUP BY artist_id HAVING count(*) > 1
