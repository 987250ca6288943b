SELECT sessionId AS session_id, min(CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS user_id, epoch_ms(min(ts)) AS first_ts, epoch_ms(max(ts)) AS last_ts, count(*) AS plays,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS songs
FROM log_events WHERE page = 'NextSong' GROUP BY sessionId
