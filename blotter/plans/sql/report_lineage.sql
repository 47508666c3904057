SELECT incident_report_number, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
  CAST(count(DISTINCT run_id) AS INTEGER) AS runs, CAST(count(*) AS INTEGER) AS rows,
  count(DISTINCT clearance_status) + max(CASE WHEN clearance_status IS NULL THEN 1 ELSE 0 END) >= 2 AS status_changed
FROM typed WHERE incident_report_number IS NOT NULL GROUP BY 1
