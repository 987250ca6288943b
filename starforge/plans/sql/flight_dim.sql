SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, airline, TRY_CAST(trunc(CASE WHEN isnan(admnum) THEN NULL ELSE admnum END) AS BIGINT) AS admin_num, fltno AS flight_number FROM (SELECT DISTINCT cicid, airline, admnum, fltno FROM arrivals)
