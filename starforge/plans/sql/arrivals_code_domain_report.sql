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
lk AS (
  SELECT 'country' AS list_name, CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) AS key, label FROM lists WHERE format_name = 'i94cntyl'
  UNION ALL SELECT 'port', code, label FROM lists WHERE format_name = 'i94prtl'
  UNION ALL SELECT 'state', code, label FROM lists WHERE format_name = 'i94addrl'
  UNION ALL SELECT 'mode', CAST(TRY_CAST(code AS BIGINT) AS VARCHAR), label FROM lists WHERE format_name = 'i94model'
  UNION ALL SELECT 'visa', CAST(code AS VARCHAR), visa_category FROM visas)
SELECT column_name, status, count(*) AS rows FROM (
  SELECT v.column_name,
         CASE WHEN v.missing THEN 'missing' WHEN lk.label IS NULL THEN 'unlisted' WHEN starts_with(lk.label, 'INVALID') THEN 'invalid'
              WHEN starts_with(lk.label, 'Collapsed') OR starts_with(lk.label, 'No Country Code') OR starts_with(lk.label, 'No PORT Code') THEN 'collapsed'
              ELSE 'valid' END AS status
  FROM (SELECT 'i94cit' AS column_name, 'country' AS list_name, CAST(TRY_CAST(trunc(CASE WHEN isnan(i94cit) THEN NULL ELSE i94cit END) AS BIGINT) AS VARCHAR) AS key, (i94cit IS NULL OR isnan(i94cit)) AS missing FROM arrivals UNION ALL SELECT 'i94res' AS column_name, 'country' AS list_name, CAST(TRY_CAST(trunc(CASE WHEN isnan(i94res) THEN NULL ELSE i94res END) AS BIGINT) AS VARCHAR) AS key, (i94res IS NULL OR isnan(i94res)) AS missing FROM arrivals UNION ALL SELECT 'i94port' AS column_name, 'port' AS list_name, i94port AS key, i94port IS NULL AS missing FROM arrivals UNION ALL SELECT 'i94addr' AS column_name, 'state' AS list_name, i94addr AS key, i94addr IS NULL AS missing FROM arrivals UNION ALL SELECT 'i94mode' AS column_name, 'mode' AS list_name, CAST(TRY_CAST(trunc(CASE WHEN isnan(i94mode) THEN NULL ELSE i94mode END) AS BIGINT) AS VARCHAR) AS key, (i94mode IS NULL OR isnan(i94mode)) AS missing FROM arrivals UNION ALL SELECT 'i94visa' AS column_name, 'visa' AS list_name, CAST(TRY_CAST(trunc(CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END) AS BIGINT) AS VARCHAR) AS key, (i94visa IS NULL OR isnan(i94visa)) AS missing FROM arrivals) v LEFT JOIN lk ON v.list_name = lk.list_name AND v.key = lk.key)
GROUP BY column_name, status
