SELECT ucr_code, CAST(month(rep_date) AS INTEGER) AS month,
  count(*) FILTER (WHERE year(rep_date) = 2023) AS n_2023,
  count(*) FILTER (WHERE year(rep_date) = 2024) AS n_2024,
  CASE WHEN count(*) FILTER (WHERE year(rep_date) = 2023) > 0
       THEN (count(*) FILTER (WHERE year(rep_date) = 2024) - count(*) FILTER (WHERE year(rep_date) = 2023))
            / count(*) FILTER (WHERE year(rep_date) = 2023) END AS change
FROM current WHERE year(rep_date) IN (2023, 2024) GROUP BY 1, 2
