WITH typed AS (
  SELECT nullif(trim(dt, E' \t\n\r\f\v'), '') AS dt, nullif(trim(average_temperature, E' \t\n\r\f\v'), '') AS mean,
         nullif(trim(average_temperature_uncertainty, E' \t\n\r\f\v'), '') AS spread, city, country, latitude, longitude
  FROM temperatures),
converted AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END AS day,
         CASE WHEN regexp_full_match(mean, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mean AS DOUBLE) END AS mean_value,
         CASE WHEN regexp_full_match(spread, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spread AS DOUBLE) END AS spread_value
  FROM typed)
SELECT day AS dt, mean_value AS average_temperature, spread_value AS average_temperature_uncertainty,
       CASE WHEN regexp_matches(city, '\S') THEN city END AS city, CASE WHEN regexp_matches(country, '\S') THEN country END AS country,
       CASE WHEN regexp_matches(latitude, '\S') THEN latitude END AS latitude, CASE WHEN regexp_matches(longitude, '\S') THEN longitude END AS longitude
FROM converted
WHERE (dt IS NULL OR day IS NOT NULL) AND (mean IS NULL OR mean_value IS NOT NULL) AND (spread IS NULL OR spread_value IS NOT NULL)
