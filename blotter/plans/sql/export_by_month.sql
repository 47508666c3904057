SELECT CAST(date_trunc('month', rep_date) AS DATE) AS month, count(*) AS rows,
  min(rep_date_time) AS min_rep_date_time, max(rep_date_time) AS max_rep_date_time
FROM current GROUP BY 1
