WITH seen AS (
  SELECT address, ucr_code, occ_date_time, count(*) OVER (
    PARTITION BY address, ucr_code ORDER BY occ_date_time RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS held
  FROM current WHERE address IS NOT NULL AND ucr_code IS NOT NULL AND occ_date_time IS NOT NULL)
SELECT address, ucr_code, count(*) AS incidents, max(held) AS peak_30d, max(occ_date_time) AS last_occ_date_time
FROM seen GROUP BY address, ucr_code HAVING max(held) > 1
