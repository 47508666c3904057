SELECT district, crime_type, incidents, rank FROM (
  SELECT district, crime_type, incidents,
    CAST(dense_rank() OVER (PARTITION BY district ORDER BY incidents DESC) AS INTEGER) AS rank
  FROM (SELECT district, crime_type, count(*) AS incidents FROM current GROUP BY 1, 2)
) WHERE rank <= 5
