SELECT f.*, p.citizen_country, p.residence_country, p.birth_year, p.gender, p.visa_type, fl.airline, fl.admin_num, fl.flight_number
FROM (SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, TRY_CAST(trunc(CASE WHEN isnan(i94yr) THEN NULL ELSE i94yr END) AS INTEGER) AS year, TRY_CAST(trunc(CASE WHEN isnan(i94mon) THEN NULL ELSE i94mon END) AS INTEGER) AS month, i94port AS city_code,
         i94addr AS state_code, CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(arrdate) THEN NULL ELSE arrdate END) AS INTEGER) AS DATE) AS arrival_date, CAST(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(depdate) THEN NULL ELSE depdate END) AS INTEGER) AS DATE) AS departure_date,
         TRY_CAST(trunc(CASE WHEN isnan(i94mode) THEN NULL ELSE i94mode END) AS INTEGER) AS mode, TRY_CAST(trunc(CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END) AS INTEGER) AS visa_type_code FROM (SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals)) f
LEFT JOIN (SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, TRY_CAST(trunc(CASE WHEN isnan(i94cit) THEN NULL ELSE i94cit END) AS INTEGER) AS citizen_country, TRY_CAST(trunc(CASE WHEN isnan(i94res) THEN NULL ELSE i94res END) AS INTEGER) AS residence_country,
                  TRY_CAST(trunc(CASE WHEN isnan(biryear) THEN NULL ELSE biryear END) AS INTEGER) AS birth_year, gender, visatype AS visa_type
           FROM (SELECT DISTINCT cicid, i94cit, i94res, biryear, gender, insnum, visatype FROM arrivals)) p ON f.cic_id = p.cic_id
LEFT JOIN (SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, airline, TRY_CAST(trunc(CASE WHEN isnan(admnum) THEN NULL ELSE admnum END) AS BIGINT) AS admin_num, fltno AS flight_number
           FROM (SELECT DISTINCT cicid, airline, admnum, fltno FROM arrivals)) fl ON f.cic_id = fl.cic_id
