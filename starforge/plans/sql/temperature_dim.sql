WITH temp_dim AS (
  SELECT CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END AS dt, CASE WHEN NOT regexp_matches(average_temperature, '^\s*$') THEN TRY_CAST(trim(average_temperature) AS DOUBLE) END AS avg_temp,
         CASE WHEN NOT regexp_matches(average_temperature_uncertainty, '^\s*$') THEN TRY_CAST(trim(average_temperature_uncertainty) AS DOUBLE) END AS avg_temp_uncertainty, city, country,
         CAST(year(CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS INTEGER) AS year, CAST(month(CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS INTEGER) AS month
  FROM (SELECT DISTINCT dt, average_temperature, average_temperature_uncertainty, city, country FROM temperatures WHERE country = 'United States'))
SELECT * FROM temp_dim
