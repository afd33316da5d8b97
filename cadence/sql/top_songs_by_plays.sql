SELECT CAST(row_number() OVER (ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INTEGER) AS rank,
       song, artist, plays
FROM (
  SELECT song, artist, count(*) AS plays
  FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
  GROUP BY song, artist
)
ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST
LIMIT 10
