SELECT f.status_code, count(*) AS failures,
  count(*) FILTER (WHERE s.last_ok_at > f.requested_at) AS recovered,
  CAST(count(DISTINCT f.run_id) AS INTEGER) AS runs, avg(f.elapsed_ms) AS mean_elapsed_ms
FROM (SELECT * FROM fetch_log WHERE status_code IS NULL OR status_code <> 200) f
LEFT JOIN (SELECT run_id, page_offset, max(requested_at) AS last_ok_at FROM fetch_log
           WHERE status_code = 200 GROUP BY 1, 2) s USING (run_id, page_offset)
GROUP BY f.status_code
