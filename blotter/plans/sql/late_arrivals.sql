SELECT incident_report_number, rep_date_time, first_fetched_at,
  CAST(floor((epoch_us(first_fetched_at) - epoch_us(rep_date_time)) / 86400000000) AS INTEGER) AS days_late
FROM (SELECT incident_report_number, max(rep_date_time) AS rep_date_time, min(fetched_at) AS first_fetched_at
      FROM typed WHERE incident_report_number IS NOT NULL GROUP BY 1)
WHERE rep_date_time IS NOT NULL AND epoch_us(first_fetched_at) - epoch_us(rep_date_time) > 1209600000000
