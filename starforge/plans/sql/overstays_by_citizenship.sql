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
stays AS (
  SELECT TRY_CAST(trunc(CASE WHEN isnan(i94cit) THEN NULL ELSE i94cit END) AS INTEGER) AS country_code, visatype AS visa_type,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS last_day,
         CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(depdate) THEN NULL ELSE depdate END) AS INTEGER) AS DATE) AS left_on
  FROM (SELECT DISTINCT * FROM arrivals))
SELECT t.country_code, c.country, t.visa_type, t.records, t.no_limit, t.on_time, t.late, t.no_departure, t.mean_days_late FROM (
  SELECT country_code, visa_type, count(*) AS records, count(*) FILTER (WHERE last_day IS NULL) AS no_limit,
         count(*) FILTER (WHERE left_on <= last_day) AS on_time, count(*) FILTER (WHERE left_on > last_day) AS late,
         count(*) FILTER (WHERE last_day IS NOT NULL AND left_on IS NULL) AS no_departure,
         avg(left_on - last_day) FILTER (WHERE left_on > last_day) AS mean_days_late
  FROM stays GROUP BY country_code, visa_type) t
LEFT JOIN countries c ON t.country_code = c.code
