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
  LEFT JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration),
txt AS (
  SELECT file_name, regexp_replace(string_agg(replace(line, chr(13), ''), chr(10) ORDER BY line_no), '(?s)/\*.*?\*/', ' ', 'g') AS t
  FROM (SELECT DISTINCT file_name, line_no, line FROM label_lines) GROUP BY file_name),
blocks AS (
  SELECT file_name, b.i AS bi, regexp_extract(b.blk, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);', 1) AS name, regexp_extract(b.blk, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);', 2) AS body
  FROM (SELECT file_name, unnest(regexp_extract_all(t, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);')) AS blk, generate_subscripts(regexp_extract_all(t, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);'), 1) AS i FROM txt) b),
entries AS (
  SELECT file_name, bi, name, e.j AS ej, e.ent FROM (
    SELECT file_name, bi, name, unnest(regexp_extract_all(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''')) AS ent, generate_subscripts(regexp_extract_all(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)'''), 1) AS j FROM blocks) e),
lists AS (
  SELECT format_name, code, arg_max(label, pos) AS label FROM (
    SELECT lower(regexp_replace(name, '^\$', '')) AS format_name,
           regexp_replace(regexp_extract(ent, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''', 1), '[\s'']', '', 'g') AS code,
           regexp_replace(replace(regexp_extract(ent, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''', 2), '''''', ''''), '^[ \t]+|[ \t]+$', '', 'g') AS label,
           (file_name, bi, ej) AS pos FROM entries)
  GROUP BY format_name, code),
countries AS (SELECT TRY_CAST(code AS INTEGER) AS code, label AS country FROM lists WHERE format_name = 'i94cntyl'),
ports AS (SELECT code, trim(label) AS city FROM lists WHERE format_name = 'i94prtl'),
states AS (SELECT code, label AS state FROM lists WHERE format_name = 'i94addrl'),
modes AS (SELECT TRY_CAST(code AS INTEGER) AS code, label AS mode FROM lists WHERE format_name = 'i94model'),
visas AS (SELECT * FROM (VALUES (1, 'Business'), (2, 'Pleasure'), (3, 'Student')) v(code, visa_category)),
fact AS (
  SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, TRY_CAST(trunc(CASE WHEN isnan(i94yr) THEN NULL ELSE i94yr END) AS INTEGER) AS year, TRY_CAST(trunc(CASE WHEN isnan(i94mon) THEN NULL ELSE i94mon END) AS INTEGER) AS month, i94port AS city_code,
         i94addr AS state_code, CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(arrdate) THEN NULL ELSE arrdate END) AS INTEGER) AS DATE) AS arrival_date, CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(depdate) THEN NULL ELSE depdate END) AS INTEGER) AS DATE) AS departure_date,
         TRY_CAST(trunc(CASE WHEN isnan(i94mode) THEN NULL ELSE i94mode END) AS INTEGER) AS mode, TRY_CAST(trunc(CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END) AS INTEGER) AS visa_type_code
  FROM (SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals))
SELECT 'songplays_keyed' AS fact_table, 'user_id' AS column_name, 'users_keyed' AS dim_table, count(*) AS orphans, count(*) = 0 AS passed
  FROM plays_k WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_k)
UNION ALL SELECT 'songplays_keyed', 'song_id', 'songs_keyed', count(*), count(*) = 0 FROM plays_k WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs_k)
UNION ALL SELECT 'songplays_keyed', 'artist_id', 'artists_keyed', count(*), count(*) = 0 FROM plays_k WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists_k)
UNION ALL SELECT 'songplays_keyed', 'start_time', 'time_keyed', count(*), count(*) = 0 FROM plays_k WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time_k)
UNION ALL SELECT 'arrivals_fact', 'city_code', 'port_codes', count(*), count(*) = 0 FROM fact WHERE city_code IS NOT NULL AND city_code NOT IN (SELECT code FROM ports WHERE code IS NOT NULL)
UNION ALL SELECT 'arrivals_fact', 'state_code', 'state_codes', count(*), count(*) = 0 FROM fact WHERE state_code IS NOT NULL AND state_code NOT IN (SELECT code FROM states WHERE code IS NOT NULL)
