SELECT CAST(date_trunc('month', c.rep_date) AS DATE) AS month, k.code_crime_type, count(*) AS incidents
FROM current c
LEFT JOIN (SELECT DISTINCT TRY_CAST(apd_code AS INTEGER) AS apd_code, crime_type AS code_crime_type
           FROM offense_codes WHERE TRY_CAST(apd_code AS INTEGER) IS NOT NULL) k
  ON c.ucr_code = k.apd_code
GROUP BY 1, 2
