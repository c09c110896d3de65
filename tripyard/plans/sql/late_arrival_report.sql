, files AS (
  SELECT file_path, substr(file_name, 1, 4) || '-' || substr(file_name, 5, 2) AS file_month,
         strptime(substr(file_name, 1, 6) || '01', '%Y%m%d') AS month_start
  FROM manifest WHERE accepted AND regexp_matches(file_name, '^[0-9]{6}')
)
SELECT f.file_path, f.file_month, CAST(count(t.source_file) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t.started_at < f.month_start) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE t.started_at >= f.month_start + INTERVAL 1 MONTH) AS BIGINT) AS future_rows
FROM files f LEFT JOIN trip_records t ON t.source_file = f.file_path
GROUP BY f.file_path, f.file_month
