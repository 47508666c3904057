SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT incident_report_number) AS reports
FROM (SELECT incident_report_number, run_id, clearance_status AS to_status,
        lag(clearance_status) OVER (PARTITION BY incident_report_number ORDER BY run_id) AS from_status,
        row_number() OVER (PARTITION BY incident_report_number ORDER BY run_id) AS k
      FROM (SELECT * EXCLUDE (rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY incident_report_number, run_id
                                           ORDER BY fetched_at DESC, page_offset DESC) AS rn
              FROM typed WHERE incident_report_number IS NOT NULL) WHERE rn = 1))
WHERE k > 1
GROUP BY 1, 2
