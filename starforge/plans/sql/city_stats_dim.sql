SELECT upper(city) AS city, upper(state) AS state, CASE WHEN NOT regexp_matches(median_age, '^\s*$') THEN TRY_CAST(trim(median_age) AS DOUBLE) END AS median_age, CASE WHEN NOT regexp_matches(average_household_size, '^\s*$') THEN TRY_CAST(trim(average_household_size) AS DOUBLE) END AS avg_household_size
FROM (SELECT DISTINCT city, state, median_age, average_household_size FROM demographics)
