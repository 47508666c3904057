SELECT CAST(floor(CAST(latitude AS DOUBLE) * 100) AS INTEGER) AS cell_lat,
  CAST(floor(CAST(longitude AS DOUBLE) * 100) AS INTEGER) AS cell_lon,
  count(*) AS incidents, count(*) FILTER (WHERE clearance_status IN ('C', 'O')) AS cleared
FROM current WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
