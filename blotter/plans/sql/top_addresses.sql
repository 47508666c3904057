SELECT CAST(row_number() OVER (ORDER BY incidents DESC, address COLLATE "C") AS INTEGER) AS rank, address, incidents
FROM (SELECT address, count(*) AS incidents FROM current WHERE address IS NOT NULL GROUP BY address)
ORDER BY incidents DESC, address COLLATE "C" LIMIT 20
