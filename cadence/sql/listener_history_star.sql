WITH plays AS (
    SELECT CAST(trim(userId, ' ') AS BIGINT) AS user_id, * FROM listen_log
    WHERE page = 'NextSong' AND regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
), moments AS (
    SELECT DISTINCT ON (user_id, ts) user_id, ts, level, firstName, lastName, gender FROM plays
    ORDER BY user_id, ts, level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST
), compared AS (
    SELECT *, row_number() OVER w = 1 OR level IS DISTINCT FROM lag(level) OVER w OR firstName IS DISTINCT FROM lag(firstName) OVER w
        OR lastName IS DISTINCT FROM lag(lastName) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w AS fresh
    FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), versions AS (
    SELECT *, row_number() OVER w AS version, lead(ts) OVER w AS until FROM compared WHERE fresh WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT p.user_id, make_timestamp(p.ts * 1000) AS start_time, p.sessionId AS session_id, p.song, p.artist,
       CAST(v.version AS INTEGER) AS version, v.level, v.firstName AS first_name, v.lastName AS last_name, v.gender,
       make_timestamp(v.ts * 1000) AS valid_from, make_timestamp(v.until * 1000) AS valid_to
FROM plays p JOIN versions v ON v.user_id = p.user_id AND p.ts >= v.ts AND (v.until IS NULL OR p.ts < v.until)
