WITH fact AS (
  SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, TRY_CAST(trunc(CASE WHEN isnan(i94yr) THEN NULL ELSE i94yr END) AS INTEGER) AS year, TRY_CAST(trunc(CASE WHEN isnan(i94mon) THEN NULL ELSE i94mon END) AS INTEGER) AS month, i94port AS city_code,
         i94addr AS state_code, CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(arrdate) THEN NULL ELSE arrdate END) AS INTEGER) AS DATE) AS arrival_date, CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(depdate) THEN NULL ELSE depdate END) AS INTEGER) AS DATE) AS departure_date,
         TRY_CAST(trunc(CASE WHEN isnan(i94mode) THEN NULL ELSE i94mode END) AS INTEGER) AS mode, TRY_CAST(trunc(CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END) AS INTEGER) AS visa_type_code
  FROM (SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals))
SELECT * FROM fact
