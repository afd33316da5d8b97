SELECT CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max([i FOR i IN range(0, length(artist) + 1) IF strlen(left(artist, i)) <= 256])) END AS artist, CASE WHEN strlen(auth) <= 256 THEN auth ELSE left(auth, list_max([i FOR i IN range(0, length(auth) + 1) IF strlen(left(auth, i)) <= 256])) END AS auth, CASE WHEN strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max([i FOR i IN range(0, length(firstName) + 1) IF strlen(left(firstName, i)) <= 256])) END AS firstName, CASE WHEN strlen(gender) <= 256 THEN gender ELSE left(gender, list_max([i FOR i IN range(0, length(gender) + 1) IF strlen(left(gender, i)) <= 256])) END AS gender,
       TRY_CAST(itemInSession AS INTEGER) AS itemInSession, CASE WHEN strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max([i FOR i IN range(0, length(lastName) + 1) IF strlen(left(lastName, i)) <= 256])) END AS lastName,
       CAST(trunc(length) AS DECIMAL(18,0)) AS length, CASE WHEN strlen(level) <= 256 THEN level ELSE left(level, list_max([i FOR i IN range(0, length(level) + 1) IF strlen(left(level, i)) <= 256])) END AS level, CASE WHEN strlen(location) <= 256 THEN location ELSE left(location, list_max([i FOR i IN range(0, length(location) + 1) IF strlen(left(location, i)) <= 256])) END AS location, CASE WHEN strlen(method) <= 256 THEN method ELSE left(method, list_max([i FOR i IN range(0, length(method) + 1) IF strlen(left(method, i)) <= 256])) END AS method,
       CASE WHEN strlen(page) <= 256 THEN page ELSE left(page, list_max([i FOR i IN range(0, length(page) + 1) IF strlen(left(page, i)) <= 256])) END AS page, CAST(registration AS FLOAT) AS registration, TRY_CAST(sessionId AS INTEGER) AS sessionId,
       CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max([i FOR i IN range(0, length(song) + 1) IF strlen(left(song, i)) <= 256])) END AS song, CAST(status AS VARCHAR) AS status, ts, CASE WHEN strlen(userAgent) <= 256 THEN userAgent ELSE left(userAgent, list_max([i FOR i IN range(0, length(userAgent) + 1) IF strlen(left(userAgent, i)) <= 256])) END AS userAgent,
       CASE WHEN regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END AS userId
FROM listen_log
