SELECT t.ucr_code, count(*) AS rows, count(DISTINCT t.incident_report_number) AS reports
FROM typed t
WHERE t.ucr_code IS NULL
   OR t.ucr_code NOT IN (SELECT TRY_CAST(apd_code AS INTEGER) FROM offense_codes WHERE TRY_CAST(apd_code AS INTEGER) IS NOT NULL)
GROUP BY t.ucr_code
