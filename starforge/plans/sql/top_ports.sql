SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, port_code NULLS LAST) AS INTEGER) AS rank, port_code, arrivals FROM (
  SELECT i94port AS port_code, count(*) AS arrivals FROM arrivals WHERE i94yr = 2016 GROUP BY i94port
  ORDER BY arrivals DESC, port_code NULLS LAST LIMIT 3)
