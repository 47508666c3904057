SELECT f.run_id, f.pages, f.requests, f.failed_requests, f.records, coalesce(l.landed_rows, 0) AS landed_rows,
  f.first_request_at, f.last_request_at, f.elapsed_ms
FROM (SELECT run_id, CAST(count(DISTINCT page_offset) AS INTEGER) AS pages, CAST(count(*) AS INTEGER) AS requests,
        CAST(count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS INTEGER) AS failed_requests,
        CAST(coalesce(sum(record_count) FILTER (WHERE status_code = 200), 0) AS BIGINT) AS records,
        min(requested_at) AS first_request_at, max(requested_at) AS last_request_at,
        CAST(sum(elapsed_ms) AS BIGINT) AS elapsed_ms
      FROM fetch_log GROUP BY run_id) f
LEFT JOIN (SELECT run_id, count(*) AS landed_rows FROM incident_reports GROUP BY run_id) l USING (run_id)
