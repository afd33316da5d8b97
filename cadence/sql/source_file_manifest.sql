SELECT song_file AS path, 'catalog' AS source, count(*) AS records FROM song_records GROUP BY song_file
UNION ALL
SELECT log_file, 'log', count(*) FROM listen_log GROUP BY log_file
UNION ALL
SELECT csv_file, 'csv', count(*) FROM event_csv_rows GROUP BY csv_file
