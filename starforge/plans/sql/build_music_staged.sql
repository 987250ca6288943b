WITH st_songs AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, CASE WHEN artist_id IS NULL OR regexp_matches(artist_id, '^\s*$') THEN NULL WHEN strlen(artist_id) <= 256 THEN artist_id ELSE (SELECT left(artist_id, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist_id, CAST(i AS BIGINT))) <= 256) END AS artist_id,
         TRY_CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude, TRY_CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
         CASE WHEN artist_location IS NULL OR regexp_matches(artist_location, '^\s*$') THEN NULL WHEN strlen(artist_location) <= 256 THEN artist_location ELSE (SELECT left(artist_location, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist_location, CAST(i AS BIGINT))) <= 256) END AS artist_location, CASE WHEN artist_name IS NULL OR regexp_matches(artist_name, '^\s*$') THEN NULL WHEN strlen(artist_name) <= 256 THEN artist_name ELSE (SELECT left(artist_name, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist_name, CAST(i AS BIGINT))) <= 256) END AS artist_name,
         CASE WHEN song_id IS NULL OR regexp_matches(song_id, '^\s*$') THEN NULL WHEN strlen(song_id) <= 256 THEN song_id ELSE (SELECT left(song_id, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(song_id, CAST(i AS BIGINT))) <= 256) END AS song_id, CASE WHEN title IS NULL OR regexp_matches(title, '^\s*$') THEN NULL WHEN strlen(title) <= 256 THEN title ELSE (SELECT left(title, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(title, CAST(i AS BIGINT))) <= 256) END AS title, TRY_CAST(trunc(duration) AS DECIMAL(18,0)) AS duration,
         CAST(year AS INTEGER) AS year FROM song_data),
st_events AS (
  SELECT CASE WHEN artist IS NULL OR regexp_matches(artist, '^\s*$') THEN NULL WHEN strlen(artist) <= 256 THEN artist ELSE (SELECT left(artist, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(artist, CAST(i AS BIGINT))) <= 256) END AS artist, CASE WHEN auth IS NULL OR regexp_matches(auth, '^\s*$') THEN NULL WHEN strlen(auth) <= 256 THEN auth ELSE (SELECT left(auth, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(auth, CAST(i AS BIGINT))) <= 256) END AS auth, CASE WHEN firstName IS NULL OR regexp_matches(firstName, '^\s*$') THEN NULL WHEN strlen(firstName) <= 256 THEN firstName ELSE (SELECT left(firstName, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(firstName, CAST(i AS BIGINT))) <= 256) END AS firstName, CASE WHEN gender IS NULL OR regexp_matches(gender, '^\s*$') THEN NULL WHEN strlen(gender) <= 256 THEN gender ELSE (SELECT left(gender, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(gender, CAST(i AS BIGINT))) <= 256) END AS gender,
         CAST(itemInSession AS INTEGER) AS itemInSession, CASE WHEN lastName IS NULL OR regexp_matches(lastName, '^\s*$') THEN NULL WHEN strlen(lastName) <= 256 THEN lastName ELSE (SELECT left(lastName, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(lastName, CAST(i AS BIGINT))) <= 256) END AS lastName, TRY_CAST(trunc(length) AS DECIMAL(18,0)) AS length,
         CASE WHEN level IS NULL OR regexp_matches(level, '^\s*$') THEN NULL WHEN strlen(level) <= 256 THEN level ELSE (SELECT left(level, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(level, CAST(i AS BIGINT))) <= 256) END AS level, CASE WHEN location IS NULL OR regexp_matches(location, '^\s*$') THEN NULL WHEN strlen(location) <= 256 THEN location ELSE (SELECT left(location, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(location, CAST(i AS BIGINT))) <= 256) END AS location, CASE WHEN method IS NULL OR regexp_matches(method, '^\s*$') THEN NULL WHEN strlen(method) <= 256 THEN method ELSE (SELECT left(method, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(method, CAST(i AS BIGINT))) <= 256) END AS method, CASE WHEN page IS NULL OR regexp_matches(page, '^\s*$') THEN NULL WHEN strlen(page) <= 256 THEN page ELSE (SELECT left(page, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(page, CAST(i AS BIGINT))) <= 256) END AS page,
         CASE WHEN CAST(registration AS VARCHAR) IS NULL OR regexp_matches(CAST(registration AS VARCHAR), '^\s*$') THEN NULL WHEN strlen(CAST(registration AS VARCHAR)) <= 256 THEN CAST(registration AS VARCHAR) ELSE (SELECT left(CAST(registration AS VARCHAR), CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(CAST(registration AS VARCHAR), CAST(i AS BIGINT))) <= 256) END AS registration, CAST(sessionId AS INTEGER) AS sessionId, CASE WHEN song IS NULL OR regexp_matches(song, '^\s*$') THEN NULL WHEN strlen(song) <= 256 THEN song ELSE (SELECT left(song, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(song, CAST(i AS BIGINT))) <= 256) END AS song,
         CAST(status AS INTEGER) AS status, epoch_ms(ts) AS ts, CASE WHEN userAgent IS NULL OR regexp_matches(userAgent, '^\s*$') THEN NULL WHEN strlen(userAgent) <= 256 THEN userAgent ELSE (SELECT left(userAgent, CAST(max(i) AS BIGINT)) FROM range(0, 1025) r(i) WHERE strlen(left(userAgent, CAST(i AS BIGINT))) <= 256) END AS userAgent, CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId
  FROM log_events WHERE NOT (itemInSession IS NOT NULL AND TRY_CAST(itemInSession AS INTEGER) IS NULL) AND NOT (length IS NOT NULL AND (TRY_CAST(trunc(length) AS DECIMAL(18,0))) IS NULL) AND NOT (sessionId IS NOT NULL AND TRY_CAST(sessionId AS INTEGER) IS NULL) AND NOT (status IS NOT NULL AND TRY_CAST(status AS INTEGER) IS NULL) AND NOT (userId IS NOT NULL AND NOT regexp_matches(userId, '^\s*$') AND (CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL)),
ts_st AS (SELECT ts AS start_time, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day, CAST(weekofyear(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(dayofweek(ts) AS INTEGER) AS weekday FROM (SELECT DISTINCT ts FROM st_events WHERE page = 'NextSong' AND ts IS NOT NULL)),
sp_st AS (
  SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM (SELECT * FROM st_events WHERE page = 'NextSong') e JOIN st_songs s ON e.song = s.title AND e.artist = s.artist_name)
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM st_events
UNION ALL SELECT 'staging_songs', count(*) FROM st_songs
UNION ALL SELECT 'songplays', count(*) FROM sp_st
UNION ALL SELECT 'users', count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM st_events WHERE userId IS NOT NULL)
UNION ALL SELECT 'songs', count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM st_songs WHERE song_id IS NOT NULL)
UNION ALL SELECT 'artists', count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM st_songs WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'time', count(*) FROM ts_st
