SELECT ucr_code, count(*) AS incidents,
  count(*) FILTER (WHERE clearance_status IN ('C', 'O')) AS cleared,
  count(*) FILTER (WHERE clearance_status IN ('C', 'O')) / count(*) AS cleared_rate
FROM current GROUP BY ucr_code
