SELECT CAST(row_number() OVER (ORDER BY growth DESC, state_code) AS INTEGER) AS rank, state_code, pop_y0, pop_y1, growth,
       CASE WHEN pop_y0 <> 0 THEN growth / pop_y0 END AS growth_rate FROM (
  SELECT state_code, CAST(sum(p0) AS BIGINT) AS pop_y0, CAST(sum(p1) AS BIGINT) AS pop_y1, CAST(sum(p1) - sum(p0) AS BIGINT) AS growth FROM (
    SELECT city, state_code, max(CASE WHEN y = 2010 THEN pop END) AS p0, max(CASE WHEN y = 2013 THEN pop END) AS p1 FROM (
      SELECT city, state_code, CASE WHEN regexp_matches(survey_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS y, CASE WHEN regexp_matches(total_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(total_population, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pop FROM demographics)
    WHERE pop IS NOT NULL AND y IN (2010, 2013) GROUP BY city, state_code)
  WHERE p0 IS NOT NULL AND p1 IS NOT NULL GROUP BY state_code ORDER BY growth DESC, state_code LIMIT 5)
