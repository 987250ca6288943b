WITH a AS (SELECT *, CAST(i94yr AS INTEGER) * 100 + CAST(i94mon AS INTEGER) AS period FROM arrivals),
t AS (SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE) END AS day
      FROM temperatures WHERE country = 'United States'),
tp AS (SELECT *, CAST(year(day) * 100 + month(day) AS INTEGER) AS period FROM t),
d AS (SELECT *, TRY_CAST(survey_year AS INTEGER) AS period FROM demographics),
first AS (
  SELECT 'f_immi' AS table_name, min(period) AS period FROM a GROUP BY cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa
  UNION ALL SELECT 'dim_immi_person', min(period) FROM a GROUP BY cicid, i94cit, i94res, biryear, gender, insnum, visatype
  UNION ALL SELECT 'dim_immi_flight', min(period) FROM a GROUP BY cicid, airline, admnum, fltno
  UNION ALL SELECT 'dim_temp', min(period) FROM tp GROUP BY dt, average_temperature, average_temperature_uncertainty, city, country
  UNION ALL SELECT 'dim_demo_pop', min(period) FROM d GROUP BY city, state, state_code, male_population, female_population, number_of_veterans, foreign_born
  UNION ALL SELECT 'dim_demo_race', min(period) FROM d GROUP BY city, state, race, race_count
  UNION ALL SELECT 'dim_demo_stats', min(period) FROM d GROUP BY city, state, median_age, average_household_size),
added AS (SELECT table_name, period, count(*) AS n FROM first GROUP BY ALL),
seen AS (
  SELECT DISTINCT unnest(['f_immi', 'dim_immi_person', 'dim_immi_flight']) AS table_name, period FROM a
  UNION ALL SELECT DISTINCT 'dim_temp', period FROM tp
  UNION ALL SELECT DISTINCT unnest(['dim_demo_pop', 'dim_demo_race', 'dim_demo_stats']), period FROM d)
SELECT s.table_name, s.period, CAST(coalesce(n, 0) AS BIGINT) AS rows_added
FROM seen s LEFT JOIN added x ON s.table_name = x.table_name AND s.period IS NOT DISTINCT FROM x.period
