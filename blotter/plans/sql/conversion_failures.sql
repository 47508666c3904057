SELECT 'incident_report_number' AS column_name, 'bigint' AS target_type, count(incident_report_number) AS non_null,
  count(*) FILTER (WHERE incident_report_number IS NOT NULL AND (CASE WHEN regexp_matches(incident_report_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(incident_report_number, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(incident_report_number, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(incident_report_number, '^\s*[+-]?(\d*)', 1) END AS BIGINT) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'rep_date' AS column_name, 'date' AS target_type, count(rep_date) AS non_null,
  count(*) FILTER (WHERE rep_date IS NOT NULL AND (CASE WHEN regexp_matches(rep_date, '^\d{4}-\d{2}-\d{2}([T ].*)?$', 's') THEN TRY_CAST(substr(rep_date, 1, 10) AS DATE) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'rep_date_time' AS column_name, 'timestamp' AS target_type, count(rep_date_time) AS non_null,
  count(*) FILTER (WHERE rep_date_time IS NOT NULL AND (TRY_CAST(rep_date_time AS TIMESTAMP)) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'rep_time' AS column_name, 'int' AS target_type, count(rep_time) AS non_null,
  count(*) FILTER (WHERE rep_time IS NOT NULL AND (CASE WHEN regexp_matches(rep_time, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(rep_time, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(rep_time, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(rep_time, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'ucr_code' AS column_name, 'int' AS target_type, count(ucr_code) AS non_null,
  count(*) FILTER (WHERE ucr_code IS NOT NULL AND (CASE WHEN regexp_matches(ucr_code, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(ucr_code, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(ucr_code, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(ucr_code, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'family_violence' AS column_name, 'boolean' AS target_type, count(family_violence) AS non_null,
  count(*) FILTER (WHERE family_violence IS NOT NULL AND (CASE lower(family_violence) WHEN 'y' THEN true WHEN 'n' THEN false END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'council_district' AS column_name, 'int' AS target_type, count(council_district) AS non_null,
  count(*) FILTER (WHERE council_district IS NOT NULL AND (CASE WHEN regexp_matches(council_district, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(council_district, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(council_district, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(council_district, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'district' AS column_name, 'int' AS target_type, count(district) AS non_null,
  count(*) FILTER (WHERE district IS NOT NULL AND (CASE WHEN regexp_matches(district, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(district, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(district, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(district, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'pra' AS column_name, 'int' AS target_type, count(pra) AS non_null,
  count(*) FILTER (WHERE pra IS NOT NULL AND (CASE WHEN regexp_matches(pra, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(pra, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(pra, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(pra, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'zip_code' AS column_name, 'int' AS target_type, count(zip_code) AS non_null,
  count(*) FILTER (WHERE zip_code IS NOT NULL AND (CASE WHEN regexp_matches(zip_code, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(zip_code, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(zip_code, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(zip_code, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'census_tract' AS column_name, 'float' AS target_type, count(census_tract) AS non_null,
  count(*) FILTER (WHERE census_tract IS NOT NULL AND (TRY_CAST(census_tract AS FLOAT)) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'clearance_date' AS column_name, 'date' AS target_type, count(clearance_date) AS non_null,
  count(*) FILTER (WHERE clearance_date IS NOT NULL AND (CASE WHEN regexp_matches(clearance_date, '^\d{4}-\d{2}-\d{2}([T ].*)?$', 's') THEN TRY_CAST(substr(clearance_date, 1, 10) AS DATE) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'occ_date' AS column_name, 'date' AS target_type, count(occ_date) AS non_null,
  count(*) FILTER (WHERE occ_date IS NOT NULL AND (CASE WHEN regexp_matches(occ_date, '^\d{4}-\d{2}-\d{2}([T ].*)?$', 's') THEN TRY_CAST(substr(occ_date, 1, 10) AS DATE) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'occ_date_time' AS column_name, 'timestamp' AS target_type, count(occ_date_time) AS non_null,
  count(*) FILTER (WHERE occ_date_time IS NOT NULL AND (TRY_CAST(occ_date_time AS TIMESTAMP)) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'occ_time' AS column_name, 'int' AS target_type, count(occ_time) AS non_null,
  count(*) FILTER (WHERE occ_time IS NOT NULL AND (CASE WHEN regexp_matches(occ_time, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(occ_time, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(occ_time, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(occ_time, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'x_coordinate' AS column_name, 'int' AS target_type, count(x_coordinate) AS non_null,
  count(*) FILTER (WHERE x_coordinate IS NOT NULL AND (CASE WHEN regexp_matches(x_coordinate, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(x_coordinate, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(x_coordinate, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(x_coordinate, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'y_coordinate' AS column_name, 'int' AS target_type, count(y_coordinate) AS non_null,
  count(*) FILTER (WHERE y_coordinate IS NOT NULL AND (CASE WHEN regexp_matches(y_coordinate, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(regexp_extract(y_coordinate, '^\s*([+-]?)', 1) || CASE WHEN regexp_extract(y_coordinate, '^\s*[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(y_coordinate, '^\s*[+-]?(\d*)', 1) END AS INTEGER) END) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'latitude' AS column_name, 'float' AS target_type, count(latitude) AS non_null,
  count(*) FILTER (WHERE latitude IS NOT NULL AND (TRY_CAST(latitude AS FLOAT)) IS NULL) AS failed
FROM incident_reports
UNION ALL
SELECT 'longitude' AS column_name, 'float' AS target_type, count(longitude) AS non_null,
  count(*) FILTER (WHERE longitude IS NOT NULL AND (TRY_CAST(longitude AS FLOAT)) IS NULL) AS failed
FROM incident_reports
