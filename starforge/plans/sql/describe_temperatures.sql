WITH temp_dim AS (
  SELECT CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END AS dt, CASE WHEN NOT regexp_matches(average_temperature, '^\s*$') THEN TRY_CAST(trim(average_temperature) AS DOUBLE) END AS avg_temp,
         CASE WHEN NOT regexp_matches(average_temperature_uncertainty, '^\s*$') THEN TRY_CAST(trim(average_temperature_uncertainty) AS DOUBLE) END AS avg_temp_uncertainty, city, country,
         CAST(year(CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS INTEGER) AS year, CAST(month(CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS INTEGER) AS month
  FROM (SELECT DISTINCT dt, average_temperature, average_temperature_uncertainty, city, country FROM temperatures WHERE country = 'United States'))
SELECT * FROM (
  SELECT 'count' AS statistic, CAST(count(avg_temp) AS DOUBLE) AS avg_temp, CAST(count(avg_temp_uncertainty) AS DOUBLE) AS avg_temp_uncertainty FROM temp_dim
  UNION ALL SELECT 'mean', avg(avg_temp), avg(avg_temp_uncertainty) FROM temp_dim
  UNION ALL SELECT 'stddev', stddev_samp(avg_temp), stddev_samp(avg_temp_uncertainty) FROM temp_dim
  UNION ALL SELECT 'min', min(avg_temp), min(avg_temp_uncertainty) FROM temp_dim
  UNION ALL SELECT '25%', quantile_cont(avg_temp, 0.25), quantile_cont(avg_temp_uncertainty, 0.25) FROM temp_dim
  UNION ALL SELECT '50%', quantile_cont(avg_temp, 0.5), quantile_cont(avg_temp_uncertainty, 0.5) FROM temp_dim
  UNION ALL SELECT '75%', quantile_cont(avg_temp, 0.75), quantile_cont(avg_temp_uncertainty, 0.75) FROM temp_dim
  UNION ALL SELECT 'max', max(avg_temp), max(avg_temp_uncertainty) FROM temp_dim)
