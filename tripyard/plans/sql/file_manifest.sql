SELECT file_path, file_name, accepted, missing, size_mb,
       CAST(CASE WHEN accepted THEN coalesce(raw_rows, 0) END AS BIGINT) AS rows
FROM manifest
