SELECT day, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows, max(CASE WHEN late THEN dh - (ts // 3600000) END) AS max_delay_hours
FROM (
  SELECT ts, day, dh, ts < dh * 3600000 AS late FROM (
    SELECT ts, TRY_CAST(regexp_extract(file_path, '^log_data/[0-9]{4}/[0-9]{2}/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-', 1) AS DATE) AS day,
           CAST(regexp_extract(file_path, '^log_data/[0-9]{4}/[0-9]{2}/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-', 2) AS INTEGER) AS h,
           (TRY_CAST(regexp_extract(file_path, '^log_data/[0-9]{4}/[0-9]{2}/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-', 1) AS DATE) - DATE '1970-01-01') * 24
             + CAST(regexp_extract(file_path, '^log_data/[0-9]{4}/[0-9]{2}/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-', 2) AS INTEGER) AS dh
    FROM log_events WHERE regexp_matches(file_path, '^log_data/[0-9]{4}/[0-9]{2}/[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-'))
  WHERE day IS NOT NULL AND h < 24)
GROUP BY day
