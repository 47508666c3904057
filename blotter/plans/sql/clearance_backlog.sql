WITH runs AS (SELECT run_id, CAST(min(fetched_at) AS DATE) AS run_date FROM incident_reports GROUP BY run_id),
known AS (
  SELECT r.run_id, r.run_date, t.district, t.rep_date, t.clearance_status, row_number() OVER (
    PARTITION BY r.run_id, t.incident_report_number ORDER BY t.fetched_at DESC, t.run_id DESC, t.page_offset DESC) AS place
  FROM runs r JOIN typed t ON t.run_id <= r.run_id WHERE t.incident_report_number IS NOT NULL)
SELECT run_id, run_date, district,
  CASE WHEN run_date - rep_date <= 30 THEN '0-30' WHEN run_date - rep_date <= 90 THEN '31-90' WHEN run_date - rep_date <= 180 THEN '91-180'
       WHEN run_date - rep_date <= 365 THEN '181-365' WHEN rep_date IS NOT NULL THEN '366+' END AS age_bucket,
  count(*) AS open_reports
FROM known WHERE place = 1 AND (clearance_status IS NULL OR clearance_status NOT IN ('C', 'O')) GROUP BY ALL
