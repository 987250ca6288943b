SELECT file_path, ts, userId, bad_columns FROM (SELECT *, concat_ws(',', CASE WHEN (itemInSession IS NOT NULL AND TRY_CAST(itemInSession AS INTEGER) IS NULL) THEN 'itemInSession' END, CASE WHEN (length IS NOT NULL AND (TRY_CAST(trunc(length) AS DECIMAL(18,0))) IS NULL) THEN 'length' END, CASE WHEN (sessionId IS NOT NULL AND TRY_CAST(sessionId AS INTEGER) IS NULL) THEN 'sessionId' END, CASE WHEN (status IS NOT NULL AND TRY_CAST(status AS INTEGER) IS NULL) THEN 'status' END, CASE WHEN (userId IS NOT NULL AND NOT regexp_matches(userId, '^\s*$') AND (CASE WHEN regexp_matches(userId, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) THEN 'userId' END) AS bad_columns FROM log_events) WHERE bad_columns <> ''
