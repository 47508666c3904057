SELECT location_type, count(*) AS incidents, count(*) / (SELECT count(*) FROM current) AS share,
  count(*) FILTER (WHERE clearance_status IN ('C', 'O')) AS cleared,
  count(*) FILTER (WHERE clearance_status IN ('C', 'O')) / count(*) AS cleared_rate
FROM current GROUP BY location_type
