SELECT ucr_code, count(*) AS n, avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days, max(d) AS max_days
FROM (SELECT ucr_code, CAST(clearance_date - occ_date AS INTEGER) AS d FROM current
      WHERE clearance_date IS NOT NULL AND occ_date IS NOT NULL)
GROUP BY ucr_code
