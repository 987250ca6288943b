SELECT 'temperatures' AS table_name, 'dt' AS column_name, 'DATE' AS target_type, count(*) FILTER (WHERE dt IS NOT NULL AND NOT regexp_matches(dt, '^\s*$') AND (CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(dt, '^\s*$')) AS blank FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'average_temperature' AS column_name, 'DOUBLE' AS target_type, count(*) FILTER (WHERE average_temperature IS NOT NULL AND NOT regexp_matches(average_temperature, '^\s*$') AND (CASE WHEN NOT regexp_matches(average_temperature, '^\s*$') THEN TRY_CAST(trim(average_temperature) AS DOUBLE) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(average_temperature, '^\s*$')) AS blank FROM temperatures
UNION ALL SELECT 'temperatures' AS table_name, 'average_temperature_uncertainty' AS column_name, 'DOUBLE' AS target_type, count(*) FILTER (WHERE average_temperature_uncertainty IS NOT NULL AND NOT regexp_matches(average_temperature_uncertainty, '^\s*$') AND (CASE WHEN NOT regexp_matches(average_temperature_uncertainty, '^\s*$') THEN TRY_CAST(trim(average_temperature_uncertainty) AS DOUBLE) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(average_temperature_uncertainty, '^\s*$')) AS blank FROM temperatures
UNION ALL SELECT 'demographics' AS table_name, 'median_age' AS column_name, 'DOUBLE' AS target_type, count(*) FILTER (WHERE median_age IS NOT NULL AND NOT regexp_matches(median_age, '^\s*$') AND (CASE WHEN NOT regexp_matches(median_age, '^\s*$') THEN TRY_CAST(trim(median_age) AS DOUBLE) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(median_age, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'male_population' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE male_population IS NOT NULL AND NOT regexp_matches(male_population, '^\s*$') AND (CASE WHEN regexp_matches(male_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(male_population, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(male_population, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'female_population' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE female_population IS NOT NULL AND NOT regexp_matches(female_population, '^\s*$') AND (CASE WHEN regexp_matches(female_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(female_population, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(female_population, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'total_population' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE total_population IS NOT NULL AND NOT regexp_matches(total_population, '^\s*$') AND (CASE WHEN regexp_matches(total_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(total_population, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(total_population, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'number_of_veterans' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE number_of_veterans IS NOT NULL AND NOT regexp_matches(number_of_veterans, '^\s*$') AND (CASE WHEN regexp_matches(number_of_veterans, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(number_of_veterans, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(number_of_veterans, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'foreign_born' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE foreign_born IS NOT NULL AND NOT regexp_matches(foreign_born, '^\s*$') AND (CASE WHEN regexp_matches(foreign_born, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(foreign_born, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(foreign_born, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'average_household_size' AS column_name, 'DOUBLE' AS target_type, count(*) FILTER (WHERE average_household_size IS NOT NULL AND NOT regexp_matches(average_household_size, '^\s*$') AND (CASE WHEN NOT regexp_matches(average_household_size, '^\s*$') THEN TRY_CAST(trim(average_household_size) AS DOUBLE) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(average_household_size, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'race_count' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE race_count IS NOT NULL AND NOT regexp_matches(race_count, '^\s*$') AND (CASE WHEN regexp_matches(race_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(race_count, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(race_count, '^\s*$')) AS blank FROM demographics
UNION ALL SELECT 'demographics' AS table_name, 'survey_year' AS column_name, 'INT' AS target_type, count(*) FILTER (WHERE survey_year IS NOT NULL AND NOT regexp_matches(survey_year, '^\s*$') AND (CASE WHEN regexp_matches(survey_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failed, count(*) FILTER (WHERE regexp_matches(survey_year, '^\s*$')) AS blank FROM demographics
