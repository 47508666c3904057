SELECT upper(trim(crime_type, ' ')) AS normal_form, list_sort(list(DISTINCT crime_type)) AS variants, count(*) AS rows
FROM incident_reports WHERE crime_type IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT crime_type) >= 2
