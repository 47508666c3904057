SELECT coalesce(r.run_id, l.run_id) AS run_id, coalesce(r.page_offset, l.page_offset) AS page_offset,
  r.reported, coalesce(l.landed, 0) AS landed
FROM (SELECT run_id, page_offset, record_count AS reported FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page_offset ORDER BY requested_at DESC, request_id DESC) rn
        FROM fetch_log WHERE status_code = 200) WHERE rn = 1) r
FULL JOIN (SELECT run_id, page_offset, count(*) AS landed FROM incident_reports GROUP BY 1, 2) l
  ON r.run_id = l.run_id AND r.page_offset = l.page_offset
WHERE r.reported IS NULL OR r.reported <> coalesce(l.landed, 0)
