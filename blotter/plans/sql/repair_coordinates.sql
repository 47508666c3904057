WITH nested AS (
  SELECT c.incident_report_number, any_value(c.address) AS address, any_value(c.latitude::DOUBLE) AS lat, any_value(c.longitude::DOUBLE) AS lon,
    any_value(TRY_CAST(r.location.latitude AS FLOAT)::DOUBLE) AS lat2, any_value(TRY_CAST(r.location.longitude AS FLOAT)::DOUBLE) AS lon2
  FROM current c JOIN incident_reports r ON TRY_CAST(r.incident_report_number AS BIGINT) = c.incident_report_number
    AND r.fetched_at = c.fetched_at AND r.run_id = c.run_id AND r.page_offset = c.page_offset
  GROUP BY c.incident_report_number),
found AS (
  SELECT incident_report_number, address, CASE WHEN lat + lon IS NOT NULL THEN 'own' WHEN lat2 + lon2 IS NOT NULL THEN 'nested' END AS source,
    CASE source WHEN 'own' THEN lat WHEN 'nested' THEN lat2 END AS latitude, CASE source WHEN 'own' THEN lon WHEN 'nested' THEN lon2 END AS longitude
  FROM nested),
means AS (SELECT address, avg(latitude) AS latitude, avg(longitude) AS longitude FROM found WHERE source IS NOT NULL GROUP BY address)
SELECT f.incident_report_number, coalesce(f.latitude, m.latitude) AS latitude, coalesce(f.longitude, m.longitude) AS longitude,
  coalesce(f.source, CASE WHEN m.address IS NOT NULL THEN 'address' END) AS source
FROM found f LEFT JOIN means m ON m.address = f.address
