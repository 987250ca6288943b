SELECT user_id, epoch_ms(ts) AS changed_at, level, prev AS previous_level FROM (
  SELECT *, lag(level) OVER w AS prev, row_number() OVER w AS rn FROM (
    SELECT CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, ts, sessionId, itemInSession, level FROM log_events WHERE page = 'NextSong') WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession))
WHERE rn = 1 OR level IS DISTINCT FROM prev
