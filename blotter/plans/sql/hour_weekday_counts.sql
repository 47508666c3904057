SELECT CAST(dayofweek(occ_date_time) + 1 AS INTEGER) AS weekday, CAST(hour(occ_date_time) AS INTEGER) AS hour,
  count(*) AS incidents
FROM current WHERE occ_date_time IS NOT NULL GROUP BY 1, 2
