WITH uplays AS (
  SELECT CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
  FROM log_events WHERE page = 'NextSong'),
users_k AS (
  SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS rn FROM uplays WHERE user_id IS NOT NULL) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn FROM uplays WHERE user_id IS NOT NULL) l
    ON f.user_id = l.user_id AND f.rn = 1 AND l.rn = 1)
SELECT * FROM users_k
