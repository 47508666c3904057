SELECT incident_report_number, run_id, prev_run_id, changed_columns FROM (
  SELECT incident_report_number, run_id, lag(run_id) OVER w AS prev_run_id,
    list_sort(list_filter([
      CASE WHEN rep_date IS DISTINCT FROM lag(rep_date) OVER w THEN 'rep_date' END,
      CASE WHEN rep_date_time IS DISTINCT FROM lag(rep_date_time) OVER w THEN 'rep_date_time' END,
      CASE WHEN rep_time IS DISTINCT FROM lag(rep_time) OVER w THEN 'rep_time' END,
      CASE WHEN crime_type IS DISTINCT FROM lag(crime_type) OVER w THEN 'crime_type' END,
      CASE WHEN ucr_category IS DISTINCT FROM lag(ucr_category) OVER w THEN 'ucr_category' END,
      CASE WHEN ucr_code IS DISTINCT FROM lag(ucr_code) OVER w THEN 'ucr_code' END,
      CASE WHEN category_description IS DISTINCT FROM lag(category_description) OVER w THEN 'category_description' END,
      CASE WHEN family_violence IS DISTINCT FROM lag(family_violence) OVER w THEN 'family_violence' END,
      CASE WHEN address IS DISTINCT FROM lag(address) OVER w THEN 'address' END,
      CASE WHEN location_type IS DISTINCT FROM lag(location_type) OVER w THEN 'location_type' END,
      CASE WHEN council_district IS DISTINCT FROM lag(council_district) OVER w THEN 'council_district' END,
      CASE WHEN district IS DISTINCT FROM lag(district) OVER w THEN 'district' END,
      CASE WHEN sector IS DISTINCT FROM lag(sector) OVER w THEN 'sector' END,
      CASE WHEN pra IS DISTINCT FROM lag(pra) OVER w THEN 'pra' END,
      CASE WHEN zip_code IS DISTINCT FROM lag(zip_code) OVER w THEN 'zip_code' END,
      CASE WHEN census_tract IS DISTINCT FROM lag(census_tract) OVER w THEN 'census_tract' END,
      CASE WHEN clearance_date IS DISTINCT FROM lag(clearance_date) OVER w THEN 'clearance_date' END,
      CASE WHEN clearance_status IS DISTINCT FROM lag(clearance_status) OVER w THEN 'clearance_status' END,
      CASE WHEN occ_date IS DISTINCT FROM lag(occ_date) OVER w THEN 'occ_date' END,
      CASE WHEN occ_date_time IS DISTINCT FROM lag(occ_date_time) OVER w THEN 'occ_date_time' END,
      CASE WHEN occ_time IS DISTINCT FROM lag(occ_time) OVER w THEN 'occ_time' END,
      CASE WHEN x_coordinate IS DISTINCT FROM lag(x_coordinate) OVER w THEN 'x_coordinate' END,
      CASE WHEN y_coordinate IS DISTINCT FROM lag(y_coordinate) OVER w THEN 'y_coordinate' END,
      CASE WHEN latitude IS DISTINCT FROM lag(latitude) OVER w THEN 'latitude' END,
      CASE WHEN longitude IS DISTINCT FROM lag(longitude) OVER w THEN 'longitude' END
    ], lambda x: x IS NOT NULL)) AS changed_columns
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY incident_report_number, run_id
                                       ORDER BY fetched_at DESC, page_offset DESC) AS rn
          FROM typed WHERE incident_report_number IS NOT NULL) WHERE rn = 1)
  WINDOW w AS (PARTITION BY incident_report_number ORDER BY run_id)
) WHERE prev_run_id IS NOT NULL AND len(changed_columns) > 0
