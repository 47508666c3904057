WITH lasting AS (
  SELECT ucr_code, coalesce(clearance_status IN ('C', 'O'), false) AS was_cleared,
    CASE WHEN clearance_status IN ('C', 'O') THEN clearance_date ELSE (SELECT max(fetched_at)::DATE FROM incident_reports) END - rep_date AS days
  FROM current),
by_day AS (SELECT ucr_code, days, count(*) AS n, count(*) FILTER (was_cleared) AS cleared FROM lasting WHERE days >= 0 GROUP BY ucr_code, days),
risk AS (SELECT *, sum(n) OVER (PARTITION BY ucr_code ORDER BY days DESC)::BIGINT AS at_risk FROM by_day)
SELECT ucr_code, days, at_risk, cleared, product(1 - cleared / at_risk) OVER (PARTITION BY ucr_code ORDER BY days) AS open_share
FROM risk WHERE cleared > 0
