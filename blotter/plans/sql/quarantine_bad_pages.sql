SELECT page_id, file_name, run_id, page_offset, CAST(strlen(body) AS BIGINT) AS body_bytes
FROM raw_pages
WHERE NOT coalesce(
  CASE WHEN json_valid(body) THEN
    json_type(body) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT')), true)
  END, false)
