SELECT count(*) AS row_count FROM event_csv_rows WHERE artist <> ''
