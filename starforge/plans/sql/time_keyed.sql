WITH time_k AS (
  SELECT epoch_ms(ts) AS start_time, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day, CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, dayname(epoch_ms(ts)) AS weekday FROM (SELECT DISTINCT ts FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL))
SELECT * FROM time_k
