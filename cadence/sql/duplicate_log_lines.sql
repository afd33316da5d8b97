SELECT log_file, sum(n)::BIGINT AS lines, count(*) AS distinct_lines, (sum(n) - count(*))::BIGINT AS repeated
FROM (SELECT *, count(*) AS n FROM listen_log GROUP BY ALL)
GROUP BY log_file
