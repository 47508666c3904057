SELECT matches, count(*) AS incident_rows, count(*) * greatest(matches, 1) AS output_rows
FROM (SELECT CAST(coalesce(m.m, 0) AS INTEGER) AS matches FROM typed t
      LEFT JOIN (SELECT TRY_CAST(apd_code AS INTEGER) AS apd_code, count(*) AS m FROM offense_codes
                 WHERE TRY_CAST(apd_code AS INTEGER) IS NOT NULL GROUP BY 1) m ON t.ucr_code = m.apd_code)
GROUP BY matches
