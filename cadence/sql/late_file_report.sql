SELECT log_file, file_date, max(arrived_at) AS arrived_at, count(*) AS rows,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) < file_date) AS late_rows,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts
FROM (SELECT *, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE) AS file_date FROM listen_log)
GROUP BY log_file, file_date
