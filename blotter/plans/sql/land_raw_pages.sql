SELECT file_name, run_id, page_offset, CAST(strlen(body) AS BIGINT) AS body_bytes, sha256(body) AS body_sha256
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM raw_pages WHERE regexp_replace(body, '^\s+|\s+$', '', 'g') <> '[]')
WHERE rn = 1
