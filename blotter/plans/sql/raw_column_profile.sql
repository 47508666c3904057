SELECT column_name, count(*) AS rows, count(*) - count(value) AS nulls,
  count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_chars
FROM incident_reports
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  address, category_description, census_tract, clearance_date, clearance_status,
  council_district, crime_type, district, family_violence, incident_report_number, latitude,
  location_type, longitude, occ_date, occ_date_time, occ_time, pra, rep_date, rep_date_time,
  rep_time, sector, ucr_category, ucr_code, x_coordinate, y_coordinate, zip_code))
GROUP BY column_name
