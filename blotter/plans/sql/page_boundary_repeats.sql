SELECT run_id, incident_report_number, CAST(count(DISTINCT page_offset) AS INTEGER) AS pages,
  CAST(count(*) AS INTEGER) AS rows
FROM typed WHERE incident_report_number IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT page_offset) >= 2
