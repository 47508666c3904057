SELECT crime_type, count(*) AS incidents, count(*) / (SELECT count(*) FROM current) AS share
FROM current GROUP BY crime_type
