SELECT district, rep_date, day_count,
  sum(day_count) OVER (PARTITION BY district ORDER BY rep_date
                       RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS rolling_28d
FROM (SELECT district, rep_date, count(*) AS day_count FROM current WHERE rep_date IS NOT NULL GROUP BY 1, 2)
