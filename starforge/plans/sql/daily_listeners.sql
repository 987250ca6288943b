SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM log_events WHERE page = 'NextSong'
GROUP BY 1
