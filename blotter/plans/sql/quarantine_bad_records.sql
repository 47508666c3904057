SELECT incident_report_number, run_id, page_offset, fetched_at, rep_date_time,
  CASE WHEN (CASE WHEN regexp_matches(incident_report_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(incident_report_number, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(incident_report_number, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(incident_report_number, '^\s*[+-]?(\d*)', 1) END AS BIGINT) END) IS NULL THEN 'report_number' ELSE 'report_time' END AS reason
FROM incident_reports
WHERE (CASE WHEN regexp_matches(incident_report_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(incident_report_number, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(incident_report_number, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(incident_report_number, '^\s*[+-]?(\d*)', 1) END AS BIGINT) END) IS NULL OR (TRY_CAST(rep_date_time AS TIMESTAMP)) IS NULL
