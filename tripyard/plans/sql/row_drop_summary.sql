, counts AS (SELECT (SELECT count(*) FROM acc) AS rows_in, (SELECT count(*) FROM kept) AS rows_out)
SELECT CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(rows_in - rows_out AS BIGINT) AS rows_dropped,
       CASE WHEN rows_in = 0 THEN 0.0 ELSE 100.0 * (CAST(rows_in - rows_out AS DOUBLE) / CAST(rows_in AS DOUBLE)) END AS drop_pct
FROM counts
