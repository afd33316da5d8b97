SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') p
WHERE NOT EXISTS (
  SELECT 1 FROM song_records r
  WHERE r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length
)
GROUP BY song, artist
