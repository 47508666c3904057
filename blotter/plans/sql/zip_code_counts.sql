SELECT zip_code, CAST(year(rep_date) AS INTEGER) AS year, count(*) AS incidents,
  count(*) FILTER (WHERE clearance_status IN ('C', 'O')) AS cleared
FROM current GROUP BY 1, 2
