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
visas AS (SELECT * FROM (VALUES (1, 'Business'), (2, 'Pleasure'), (3, 'Student')) v(code, visa_category))
SELECT TRY_CAST(trunc(CASE WHEN isnan(r.cicid) THEN NULL ELSE r.cicid END) AS BIGINT) AS cic_id, r.i94port AS port_code, p.city AS port_label, r.i94addr AS state_code,
       CASE WHEN r.i94addr IS NULL THEN NULL ELSE coalesce(s.state, (SELECT state FROM states WHERE code = '99')) END AS state_label,
       c1.country AS citizen_country, c2.country AS residence_country, m.mode, v.visa_category
FROM arrivals r
LEFT JOIN ports p ON r.i94port = p.code LEFT JOIN states s ON r.i94addr = s.code
LEFT JOIN countries c1 ON TRY_CAST(trunc(CASE WHEN isnan(r.i94cit) THEN NULL ELSE r.i94cit END) AS INTEGER) = c1.code LEFT JOIN countries c2 ON TRY_CAST(trunc(CASE WHEN isnan(r.i94res) THEN NULL ELSE r.i94res END) AS INTEGER) = c2.code
LEFT JOIN modes m ON TRY_CAST(trunc(CASE WHEN isnan(r.i94mode) THEN NULL ELSE r.i94mode END) AS INTEGER) = m.code LEFT JOIN visas v ON TRY_CAST(trunc(CASE WHEN isnan(r.i94visa) THEN NULL ELSE r.i94visa END) AS INTEGER) = v.code
