SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv_rows WHERE artist <> ''
