SELECT incident_report_number, run_id, page_offset, fetched_at, CAST(count(*) AS INTEGER) AS copies
FROM incident_reports
GROUP BY incident_report_number, run_id, page_offset, fetched_at, address, category_description, census_tract, clearance_date, clearance_status, council_district, crime_type, district, family_violence, latitude, location_type, longitude, occ_date, occ_date_time, occ_time, pra, rep_date, rep_date_time, rep_time, sector, ucr_category, ucr_code, x_coordinate, y_coordinate, zip_code, location
HAVING count(*) > 1
