-- offense_codes holds the same rows as the code-list CSV file the job parses.
SELECT t.incident_report_number, t.rep_date, t.rep_date_time, t.rep_time, t.crime_type, t.ucr_category, t.ucr_code, t.category_description, t.family_violence, t.address, t.location_type, t.council_district, t.district, t.sector, t.pra, t.zip_code, t.census_tract, t.clearance_date, t.clearance_status, t.occ_date, t.occ_date_time, t.occ_time, t.x_coordinate, t.y_coordinate, t.latitude, t.longitude,
  k.code_crime_type, k.nibrs_ucr, k.description, k.apd_code, k.ext, k.offense
FROM typed t
LEFT JOIN (SELECT crime_type AS code_crime_type, nibrs_ucr, description, TRY_CAST(apd_code AS INTEGER) AS apd_code, ext, offense
   FROM offense_codes) k
  ON t.ucr_code = k.apd_code
