SELECT TRY_CAST(trunc(CASE WHEN isnan(cicid) THEN NULL ELSE cicid END) AS BIGINT) AS cic_id, TRY_CAST(trunc(CASE WHEN isnan(i94cit) THEN NULL ELSE i94cit END) AS INTEGER) AS citizen_country, TRY_CAST(trunc(CASE WHEN isnan(i94res) THEN NULL ELSE i94res END) AS INTEGER) AS residence_country, TRY_CAST(trunc(CASE WHEN isnan(biryear) THEN NULL ELSE biryear END) AS INTEGER) AS birth_year,
       gender, insnum AS ins_num, visatype AS visa_type FROM (SELECT DISTINCT cicid, i94cit, i94res, biryear, gender, insnum, visatype FROM arrivals)
