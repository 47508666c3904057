SELECT run_id, page_offset, attempts, last_requested_at, last_status FROM (
  SELECT run_id, page_offset, CAST(count(*) OVER (PARTITION BY run_id, page_offset) AS INTEGER) AS attempts,
    requested_at AS last_requested_at, status_code AS last_status,
    row_number() OVER (PARTITION BY run_id, page_offset ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM fetch_log
) WHERE rn = 1 AND (last_status IS NULL OR last_status <> 200)
