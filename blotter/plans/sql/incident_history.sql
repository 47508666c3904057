WITH versions AS (
  SELECT * FROM typed WHERE incident_report_number IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY incident_report_number, run_id ORDER BY fetched_at DESC, page_offset DESC) = 1),
compared AS (
  SELECT *, row(rep_date, rep_date_time, rep_time, crime_type, ucr_category, ucr_code, category_description, family_violence,
      address, location_type, council_district, district, sector, pra, zip_code, census_tract, clearance_date,
      clearance_status, occ_date, occ_date_time, occ_time, x_coordinate, y_coordinate, latitude, longitude) AS fields,
    lag(fields) OVER (PARTITION BY incident_report_number ORDER BY run_id) AS fields_before FROM versions)
SELECT incident_report_number, rep_date, rep_date_time, rep_time, crime_type, ucr_category, ucr_code,
  category_description, family_violence, address, location_type, council_district, district, sector, pra,
  zip_code, census_tract, clearance_date, clearance_status, occ_date, occ_date_time, occ_time, x_coordinate,
  y_coordinate, latitude, longitude,
  run_id AS valid_from_run, lead(run_id) OVER (PARTITION BY incident_report_number ORDER BY run_id) AS valid_to_run
FROM compared WHERE fields_before IS NULL OR fields IS DISTINCT FROM fields_before
