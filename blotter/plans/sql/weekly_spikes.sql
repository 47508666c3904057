WITH weekly AS (
  SELECT ucr_code, CAST(date_trunc('week', rep_date) AS DATE) AS week, count(*) AS n
  FROM current WHERE rep_date IS NOT NULL AND ucr_code IS NOT NULL GROUP BY 1, 2
), spans AS (
  SELECT ucr_code, min(week) AS first, max(week) AS last FROM weekly GROUP BY 1
), filled AS (
  SELECT s.ucr_code, CAST(g.week AS DATE) AS week, coalesce(w.n, 0) AS count
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.first, s.last, INTERVAL 7 DAY)) AS week) g
  LEFT JOIN weekly w ON w.ucr_code = s.ucr_code AND w.week = CAST(g.week AS DATE)
), stats AS (
  SELECT ucr_code, week, count,
    count(count) OVER w8 AS k, avg(count) OVER w8 AS baseline, stddev_pop(count) OVER w8 AS sd
  FROM filled
  WINDOW w8 AS (PARTITION BY ucr_code ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT ucr_code, week, count, baseline, sd FROM stats
WHERE k = 8 AND count > baseline + 3 * sd AND count >= 5
