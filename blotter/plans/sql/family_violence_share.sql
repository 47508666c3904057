SELECT council_district, count(*) AS incidents,
  count(*) FILTER (WHERE family_violence) AS fv_true,
  count(*) FILTER (WHERE NOT family_violence) AS fv_false,
  count(*) FILTER (WHERE family_violence IS NULL) AS fv_null,
  CASE WHEN count(family_violence) > 0
       THEN count(*) FILTER (WHERE family_violence) / count(family_violence) END AS true_share
FROM current GROUP BY council_district
