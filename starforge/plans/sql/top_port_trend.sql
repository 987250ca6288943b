WITH tp AS (SELECT i94port AS p FROM arrivals WHERE i94yr = 2016 GROUP BY i94port ORDER BY count(*) DESC, i94port NULLS LAST LIMIT 5),
m AS (SELECT i94port AS port_code, TRY_CAST(trunc(CASE WHEN isnan(i94yr) THEN NULL ELSE i94yr END) AS INTEGER) AS year, TRY_CAST(trunc(CASE WHEN isnan(i94mon) THEN NULL ELSE i94mon END) AS INTEGER) AS month, count(*) AS entries
      FROM arrivals WHERE i94port IN (SELECT p FROM tp) OR (i94port IS NULL AND EXISTS (SELECT 1 FROM tp WHERE p IS NULL)) GROUP BY ALL)
SELECT a.port_code, a.year, a.month, a.entries, a.entries - b.entries AS change
FROM m a LEFT JOIN m b ON a.port_code IS NOT DISTINCT FROM b.port_code AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
