SELECT council_district, count(*) AS n, avg(d) AS mean_min,
  quantile_cont(d, 0.5) AS p50_min, quantile_cont(d, 0.9) AS p90_min,
  avg(CASE WHEN d > 1440 THEN 1.0 ELSE 0.0 END) AS over_day_share
FROM (SELECT council_district,
        (epoch_us(rep_date_time) - epoch_us(occ_date_time)) / 60000000.0 AS d
      FROM current WHERE rep_date_time IS NOT NULL AND occ_date_time IS NOT NULL)
GROUP BY council_district
