WITH base AS (SELECT date_trunc('month', rep_date)::DATE AS month, ucr_code, address, zip_code, council_district FROM current),
a AS (SELECT *, address IS NOT NULL AND count(*) OVER (PARTITION BY month, ucr_code, address) >= 5 AS done FROM base),
z AS (SELECT * EXCLUDE (done), zip_code IS NOT NULL AND count(*) OVER (PARTITION BY month, ucr_code, zip_code) >= 5 AS done FROM a WHERE NOT done),
d AS (SELECT * EXCLUDE (done), council_district IS NOT NULL AND count(*) OVER (PARTITION BY month, ucr_code, council_district) >= 5 AS done FROM z WHERE NOT done)
SELECT month, ucr_code, 'address' AS place_level, address AS place, count(*) AS incidents FROM a WHERE done GROUP BY ALL
UNION ALL SELECT month, ucr_code, 'zip_code', zip_code::VARCHAR, count(*) FROM z WHERE done GROUP BY ALL
UNION ALL SELECT month, ucr_code, 'council_district', council_district::VARCHAR, count(*) FROM d WHERE done GROUP BY ALL
UNION ALL SELECT month, ucr_code, 'city', NULL, count(*) FROM d WHERE NOT done GROUP BY month, ucr_code HAVING count(*) >= 5
