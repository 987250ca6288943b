SELECT city, state, state_code, CASE WHEN regexp_matches(male_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(male_population, '^\s+|\s+$', '', 'g') AS INTEGER) END AS num_male, CASE WHEN regexp_matches(female_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(female_population, '^\s+|\s+$', '', 'g') AS INTEGER) END AS num_female,
       CASE WHEN regexp_matches(number_of_veterans, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(number_of_veterans, '^\s+|\s+$', '', 'g') AS INTEGER) END AS num_veterans, CASE WHEN regexp_matches(foreign_born, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(foreign_born, '^\s+|\s+$', '', 'g') AS INTEGER) END AS num_foreign_born
FROM (SELECT DISTINCT city, state, state_code, male_population, female_population, number_of_veterans, foreign_born FROM demographics)
