WITH txt AS (
  SELECT file_name, regexp_replace(string_agg(replace(line, chr(13), ''), chr(10) ORDER BY line_no), '(?s)/\*.*?\*/', ' ', 'g') AS t
  FROM (SELECT DISTINCT file_name, line_no, line FROM label_lines) GROUP BY file_name),
blocks AS (
  SELECT file_name, b.i AS bi, regexp_extract(b.blk, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);', 1) AS name, regexp_extract(b.blk, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);', 2) AS body
  FROM (SELECT file_name, unnest(regexp_extract_all(t, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);')) AS blk, generate_subscripts(regexp_extract_all(t, '(?im)^[ \t]*value[ \t]+(\$?[A-Za-z0-9_]+)((?:[^;'']|''(?:[^'']|'''')*'')*);'), 1) AS i FROM txt) b),
entries AS (
  SELECT file_name, bi, name, e.j AS ej, e.ent FROM (
    SELECT file_name, bi, name, unnest(regexp_extract_all(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''')) AS ent, generate_subscripts(regexp_extract_all(body, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)'''), 1) AS j FROM blocks) e),
lists AS (
  SELECT format_name, code, arg_max(label, pos) AS label FROM (
    SELECT lower(regexp_replace(name, '^\$', '')) AS format_name,
           regexp_replace(regexp_extract(ent, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''', 1), '[\s'']', '', 'g') AS code,
           regexp_replace(replace(regexp_extract(ent, '(''(?:[^'']|'''')*''|[^\s='';]+)\s*=\s*''((?:[^'']|'''')*)''', 2), '''''', ''''), '^[ \t]+|[ \t]+$', '', 'g') AS label,
           (file_name, bi, ej) AS pos FROM entries)
  GROUP BY format_name, code),
countries AS (SELECT TRY_CAST(code AS INTEGER) AS code, label AS country FROM lists WHERE format_name = 'i94cntyl'),
ports AS (SELECT code, trim(label) AS city FROM lists WHERE format_name = 'i94prtl'),
states AS (SELECT code, label AS state FROM lists WHERE format_name = 'i94addrl'),
modes AS (SELECT TRY_CAST(code AS INTEGER) AS code, label AS mode FROM lists WHERE format_name = 'i94model'),
visas AS (SELECT * FROM (VALUES (1, 'Business'), (2, 'Pleasure'), (3, 'Student')) v(code, visa_category)),
a0 AS (SELECT DISTINCT * FROM arrivals),
a AS (SELECT * REPLACE (CASE WHEN i94addr IN (SELECT code FROM states) THEN i94addr ELSE '99' END AS i94addr,
                        CASE WHEN i94mode IS NULL OR isnan(i94mode) THEN 9 ELSE i94mode END AS i94mode),
             i94addr IS DISTINCT FROM (CASE WHEN i94addr IN (SELECT code FROM states) THEN i94addr ELSE '99' END) AS f_i94addr,
             (i94mode IS NULL OR isnan(i94mode)) AS f_i94mode FROM a0),
t AS (SELECT DISTINCT * FROM temperatures
      WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL AND regexp_matches(average_temperature, '\S')),
d0 AS (SELECT DISTINCT * FROM demographics),
d1 AS (SELECT *, TRY_CAST(trim(male_population) AS BIGINT) AS m, TRY_CAST(trim(female_population) AS BIGINT) AS f, TRY_CAST(trim(total_population) AS BIGINT) AS s,
              NOT coalesce(regexp_matches(male_population, '\S'), false) AS no_m, NOT coalesce(regexp_matches(female_population, '\S'), false) AS no_f,
              NOT coalesce(regexp_matches(total_population, '\S'), false) AS no_s FROM d0),
d AS (SELECT * REPLACE (CASE WHEN no_m AND s - f IS NOT NULL THEN CAST(s - f AS VARCHAR) ELSE male_population END AS male_population,
                        CASE WHEN no_f AND s - m IS NOT NULL THEN CAST(s - m AS VARCHAR) ELSE female_population END AS female_population,
                        CASE WHEN no_s AND m + f IS NOT NULL THEN CAST(m + f AS VARCHAR) ELSE total_population END AS total_population),
             no_m AND s - f IS NOT NULL AS f_male_population, no_f AND s - m IS NOT NULL AS f_female_population,
             no_s AND m + f IS NOT NULL AS f_total_population FROM d1)
SELECT 'arrivals' AS table_name, 'cicid' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "cicid" IS NULL OR isnan("cicid")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94yr' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "i94yr" IS NULL OR isnan("i94yr")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94mon' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "i94mon" IS NULL OR isnan("i94mon")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94cit' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "i94cit" IS NULL OR isnan("i94cit")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94res' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "i94res" IS NULL OR isnan("i94res")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94port' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("i94port", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'arrdate' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "arrdate" IS NULL OR isnan("arrdate")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94mode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE f_i94mode) AS filled, count(*) FILTER (WHERE "i94mode" IS NULL OR isnan("i94mode")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94addr' AS column_name, count(*) AS rows, count(*) FILTER (WHERE f_i94addr) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("i94addr", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'depdate' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "depdate" IS NULL OR isnan("depdate")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94bir' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "i94bir" IS NULL OR isnan("i94bir")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'i94visa' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "i94visa" IS NULL OR isnan("i94visa")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'count' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "count" IS NULL OR isnan("count")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'dtadfile' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("dtadfile", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'visapost' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("visapost", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'occup' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("occup", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'entdepa' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("entdepa", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'entdepd' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("entdepd", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'entdepu' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("entdepu", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'matflag' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("matflag", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'biryear' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "biryear" IS NULL OR isnan("biryear")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'dtaddto' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("dtaddto", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'gender' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("gender", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'insnum' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("insnum", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'airline' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("airline", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'admnum' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE "admnum" IS NULL OR isnan("admnum")) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'fltno' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("fltno", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'visatype' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("visatype", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'arrivals' AS table_name, 'source_file' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("source_file", '\S'), false)) AS missing FROM a
UNION ALL SELECT 'temperatures' AS table_name, 'dt' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("dt", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'temperatures' AS table_name, 'average_temperature' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("average_temperature", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'temperatures' AS table_name, 'average_temperature_uncertainty' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("average_temperature_uncertainty", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'temperatures' AS table_name, 'city' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("city", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'temperatures' AS table_name, 'country' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("country", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'temperatures' AS table_name, 'latitude' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("latitude", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'temperatures' AS table_name, 'longitude' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("longitude", '\S'), false)) AS missing FROM t
UNION ALL SELECT 'demographics' AS table_name, 'city' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("city", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'state' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("state", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'median_age' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("median_age", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'male_population' AS column_name, count(*) AS rows, count(*) FILTER (WHERE f_male_population) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("male_population", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'female_population' AS column_name, count(*) AS rows, count(*) FILTER (WHERE f_female_population) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("female_population", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'total_population' AS column_name, count(*) AS rows, count(*) FILTER (WHERE f_total_population) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("total_population", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'number_of_veterans' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("number_of_veterans", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'foreign_born' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("foreign_born", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'average_household_size' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("average_household_size", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'state_code' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("state_code", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'race' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("race", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'race_count' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("race_count", '\S'), false)) AS missing FROM d
UNION ALL SELECT 'demographics' AS table_name, 'survey_year' AS column_name, count(*) AS rows, CAST(0 AS BIGINT) AS filled, count(*) FILTER (WHERE NOT coalesce(regexp_matches("survey_year", '\S'), false)) AS missing FROM d
