WITH p_events AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, TRY_CAST(trunc(length) AS DECIMAL(18,0)) AS length,
         level, location, method, page, TRY_CAST(trunc(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionId,
         song, CAST(status AS INTEGER) AS status, ts, userAgent, CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId
  FROM log_events WHERE NOT (coalesce(strlen(artist) > 256, false) OR coalesce(strlen(auth) > 256, false) OR coalesce(strlen(firstName) > 256, false) OR coalesce(strlen(gender) > 256, false) OR coalesce(strlen(lastName) > 256, false) OR coalesce(strlen(level) > 256, false) OR coalesce(strlen(location) > 256, false) OR coalesce(strlen(method) > 256, false) OR coalesce(strlen(page) > 256, false) OR coalesce(strlen(song) > 256, false) OR coalesce(strlen(userAgent) > 256, false) OR coalesce(strlen(userId) > 256, false)) AND NOT (itemInSession IS NOT NULL AND TRY_CAST(itemInSession AS INTEGER) IS NULL) AND NOT (length IS NOT NULL AND (TRY_CAST(trunc(length) AS DECIMAL(18,0))) IS NULL) AND NOT (sessionId IS NOT NULL AND TRY_CAST(sessionId AS INTEGER) IS NULL) AND NOT (status IS NOT NULL AND TRY_CAST(status AS INTEGER) IS NULL) AND NOT (userId IS NOT NULL AND NOT regexp_matches(userId, '^\s*$') AND (CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL))
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM p_events WHERE page = 'NextSong'
