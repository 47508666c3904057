SELECT district, CAST(date_trunc('month', occ_date) AS DATE) AS month, count(*) AS incidents
FROM current GROUP BY 1, 2
