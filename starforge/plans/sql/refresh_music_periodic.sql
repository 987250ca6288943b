WITH p_songs AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, TRY_CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         TRY_CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude, artist_location, artist_name, song_id, title,
         TRY_CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
  FROM song_data WHERE NOT (coalesce(strlen(artist_id) > 256, false) OR coalesce(strlen(artist_location) > 256, false) OR coalesce(strlen(artist_name) > 256, false) OR coalesce(strlen(song_id) > 256, false) OR coalesce(strlen(title) > 256, false))),
p_events AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, TRY_CAST(trunc(length) AS DECIMAL(18,0)) AS length,
         level, location, method, page, TRY_CAST(trunc(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionId,
         song, CAST(status AS INTEGER) AS status, ts, userAgent, CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId
  FROM log_events WHERE starts_with(file_path, 'log_data/2018/11/2018-11-15-12') AND NOT (coalesce(strlen(artist) > 256, false) OR coalesce(strlen(auth) > 256, false) OR coalesce(strlen(firstName) > 256, false) OR coalesce(strlen(gender) > 256, false) OR coalesce(strlen(lastName) > 256, false) OR coalesce(strlen(level) > 256, false) OR coalesce(strlen(location) > 256, false) OR coalesce(strlen(method) > 256, false) OR coalesce(strlen(page) > 256, false) OR coalesce(strlen(song) > 256, false) OR coalesce(strlen(userAgent) > 256, false) OR coalesce(strlen(userId) > 256, false)) AND NOT (itemInSession IS NOT NULL AND TRY_CAST(itemInSession AS INTEGER) IS NULL) AND NOT (length IS NOT NULL AND (TRY_CAST(trunc(length) AS DECIMAL(18,0))) IS NULL) AND NOT (sessionId IS NOT NULL AND TRY_CAST(sessionId AS INTEGER) IS NULL) AND NOT (status IS NOT NULL AND TRY_CAST(status AS INTEGER) IS NULL) AND NOT (userId IS NOT NULL AND NOT regexp_matches(userId, '^\s*$') AND (CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)),
p_plays AS (
  SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms((e.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
         epoch_ms((e.ts // 1000) * 1000) AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
         e.location, e.userAgent AS user_agent
  FROM (SELECT * FROM p_events WHERE page = 'NextSong') e
  LEFT JOIN p_songs s ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration),
p_time AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
         CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(CAST(month(start_time) AS INTEGER) AS VARCHAR) AS month,
         CAST(year(start_time) AS INTEGER) AS year, CAST(CAST(dayofweek(start_time) AS INTEGER) AS VARCHAR) AS weekday
  FROM p_plays),
r AS (SELECT 'songplays' AS table_name, count(*) AS rows, count(*) FILTER (WHERE songplay_id IS NULL) AS null_keys FROM p_plays
UNION ALL SELECT 'users', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM p_events WHERE page = 'NextSong' AND userId IS NOT NULL)
UNION ALL SELECT 'songs', count(*), count(*) FILTER (WHERE song_id IS NULL) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM p_songs)
UNION ALL SELECT 'artists', count(*), count(*) FILTER (WHERE artist_id IS NULL) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM p_songs)
UNION ALL SELECT 'time', count(*), count(*) FILTER (WHERE start_time IS NULL) FROM p_time) SELECT table_name, rows, null_keys, rows > 0 AND null_keys = 0 AS passed FROM r
