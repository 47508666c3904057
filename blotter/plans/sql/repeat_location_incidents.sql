SELECT address, count(*) AS incidents,
  count(*) FILTER (WHERE prev_t IS NOT NULL AND epoch_us(occ_date_time) - epoch_us(prev_t) <= 604800000000) AS repeats
FROM (SELECT address, occ_date_time,
        lag(occ_date_time) OVER (PARTITION BY address ORDER BY occ_date_time, incident_report_number) AS prev_t
      FROM current WHERE address IS NOT NULL AND occ_date_time IS NOT NULL)
GROUP BY address
HAVING count(*) FILTER (WHERE prev_t IS NOT NULL AND epoch_us(occ_date_time) - epoch_us(prev_t) <= 604800000000) > 0
