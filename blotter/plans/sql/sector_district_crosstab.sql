SELECT sector,
  count(*) FILTER (WHERE district = 1) AS d1, count(*) FILTER (WHERE district = 2) AS d2,
  count(*) FILTER (WHERE district = 3) AS d3, count(*) FILTER (WHERE district = 4) AS d4,
  count(*) FILTER (WHERE district = 5) AS d5, count(*) FILTER (WHERE district = 6) AS d6,
  count(*) FILTER (WHERE district = 7) AS d7, count(*) FILTER (WHERE district = 8) AS d8,
  count(*) FILTER (WHERE district = 9) AS d9,
  count(*) FILTER (WHERE district IS NULL OR district NOT BETWEEN 1 AND 9) AS d_other
FROM current GROUP BY sector
