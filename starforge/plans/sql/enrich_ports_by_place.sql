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
temp_dim AS (
  SELECT CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END AS dt, CASE WHEN NOT regexp_matches(average_temperature, '^\s*$') THEN TRY_CAST(trim(average_temperature) AS DOUBLE) END AS avg_temp,
         CASE WHEN NOT regexp_matches(average_temperature_uncertainty, '^\s*$') THEN TRY_CAST(trim(average_temperature_uncertainty) AS DOUBLE) END AS avg_temp_uncertainty, city, country,
         CAST(year(CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS INTEGER) AS year, CAST(month(CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt AS DATE) END) AS INTEGER) AS month
  FROM (SELECT DISTINCT dt, average_temperature, average_temperature_uncertainty, city, country FROM temperatures WHERE country = 'United States')),
pp AS (SELECT code AS port_code,
         CASE WHEN regexp_matches(trim(city), '^([^,]+),[ \t]*([A-Za-z]{2})$') THEN upper(trim(regexp_extract(trim(city), '^([^,]+),[ \t]*([A-Za-z]{2})$', 1))) END AS city,
         CASE WHEN regexp_matches(trim(city), '^([^,]+),[ \t]*([A-Za-z]{2})$') THEN upper(regexp_extract(trim(city), '^([^,]+),[ \t]*([A-Za-z]{2})$', 2)) END AS state_code
       FROM ports),
d AS (SELECT upper(city) AS city, state_code, CASE WHEN regexp_matches(survey_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(survey_year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE WHEN regexp_matches(total_population, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace(total_population, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pop FROM demographics),
latest AS (SELECT city, state_code, max(pop) AS population FROM d
           WHERE (city, state_code, year) IN (SELECT (city, state_code, max(year)) FROM d GROUP BY city, state_code) GROUP BY city, state_code),
shared AS (SELECT city, count(DISTINCT state_code) > 1 AS shared_name FROM d GROUP BY city),
tmp AS (SELECT upper(city) AS city, avg(avg_temp) AS avg_temp FROM temp_dim GROUP BY upper(city))
SELECT pp.port_code, pp.city, pp.state_code, l.population, t.avg_temp,
       CASE WHEN pp.city IS NOT NULL THEN coalesce(s.shared_name, false) END AS shared_name
FROM pp LEFT JOIN latest l ON pp.city = l.city AND pp.state_code = l.state_code
LEFT JOIN tmp t ON pp.city = t.city LEFT JOIN shared s ON pp.city = s.city
