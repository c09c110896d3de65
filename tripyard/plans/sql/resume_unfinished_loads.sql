, files AS (
  SELECT m.file_path, l.modified_at, CAST(coalesce(m.raw_rows, 0) AS BIGINT) AS rows
  FROM manifest m JOIN landing_files l ON l.file_path = m.file_path WHERE m.accepted
), runs AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.file_path ORDER BY r.started_at DESC, r.run_id DESC) AS rn
  FROM load_runs r
)
SELECT f.file_path, f.modified_at,
       CAST((SELECT count(*) FROM load_runs r WHERE r.file_path = f.file_path) AS BIGINT) AS attempts,
       (SELECT status FROM runs WHERE runs.file_path = f.file_path AND rn = 1) AS last_status,
       f.rows
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.file_path = f.file_path AND r.status = 'succeeded'
                  AND r.started_at >= f.modified_at)
