SELECT c.apd_code, c.code_rows, c.classes, c.has_base_row, coalesce(i.incident_rows, 0) AS incident_rows
FROM (SELECT TRY_CAST(apd_code AS INTEGER) AS apd_code, CAST(count(*) AS INTEGER) AS code_rows,
        list_sort(list(DISTINCT crime_type)) AS classes, bool_or(ext = '0') AS has_base_row
      FROM offense_codes GROUP BY 1 HAVING count(*) > 1) c
LEFT JOIN (SELECT ucr_code, count(*) AS incident_rows FROM typed GROUP BY 1) i ON i.ucr_code = c.apd_code
