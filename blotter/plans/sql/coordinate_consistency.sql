SELECT run_id, count(*) AS rows,
  count(*) FILTER (WHERE cat = 'match') AS match, count(*) FILTER (WHERE cat = 'mismatch') AS mismatch,
  count(*) FILTER (WHERE cat = 'nested_only') AS nested_only, count(*) FILTER (WHERE cat = 'top_only') AS top_only,
  count(*) FILTER (WHERE cat = 'both_missing') AS both_missing
FROM (SELECT run_id, CASE
    WHEN tl IS NULL AND tlo IS NULL AND nl IS NULL AND nlo IS NULL THEN 'both_missing'
    WHEN tl IS NULL AND tlo IS NULL THEN 'nested_only'
    WHEN nl IS NULL AND nlo IS NULL THEN 'top_only'
    WHEN tl IS DISTINCT FROM nl OR tlo IS DISTINCT FROM nlo THEN 'mismatch'
    ELSE 'match' END AS cat
  FROM (SELECT run_id, trim(latitude, ' ') AS tl, trim(longitude, ' ') AS tlo,
          trim(location.latitude, ' ') AS nl, trim(location.longitude, ' ') AS nlo FROM incident_reports))
GROUP BY run_id
