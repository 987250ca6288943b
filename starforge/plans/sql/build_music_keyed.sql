WITH songs_k AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE song_id IS NOT NULL) WHERE rn = 1),
artists_k AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path NULLS LAST, line_no NULLS LAST) AS rn
    FROM song_data WHERE artist_id IS NOT NULL) WHERE rn = 1),
uplays AS (
  SELECT CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
  FROM log_events WHERE page = 'NextSong'),
users_k AS (
  SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS rn FROM uplays WHERE user_id IS NOT NULL) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn FROM uplays WHERE user_id IS NOT NULL) l
    ON f.user_id = l.user_id AND f.rn = 1 AND l.rn = 1),
time_k AS (
  SELECT epoch_ms(ts) AS start_time, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day, CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, dayname(epoch_ms(ts)) AS weekday FROM (SELECT DISTINCT ts FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)),
cat AS (
  SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, s.duration FROM songs_k s JOIN artists_k a ON s.artist_id = a.artist_id),
cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) AS rn FROM cat
                 WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL) WHERE rn = 1),
plays_k AS (
  SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.file_path) AS songplay_id,
         epoch_ms(p.ts) AS start_time, CASE WHEN regexp_matches(p.userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(p.userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, p.level, c.song_id, c.artist_id,
         CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent, p.file_path
  FROM (SELECT * FROM log_events WHERE page = 'NextSong') p
  LEFT JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration)
SELECT 'songs' AS table_name, count(*) AS row_count FROM songs_k UNION ALL SELECT 'artists' AS table_name, count(*) AS row_count FROM artists_k UNION ALL SELECT 'users' AS table_name, count(*) AS row_count FROM users_k UNION ALL SELECT 'time' AS table_name, count(*) AS row_count FROM time_k UNION ALL SELECT 'songplays' AS table_name, count(*) AS row_count FROM plays_k
