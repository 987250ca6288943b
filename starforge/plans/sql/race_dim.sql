SELECT city, state, race, CASE WHEN regexp_matches(race_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(race_count, '^\s+|\s+$', '', 'g') AS INTEGER) END AS num FROM (SELECT DISTINCT city, state, race, race_count FROM demographics)
