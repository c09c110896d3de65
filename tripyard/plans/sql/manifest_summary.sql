SELECT CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(coalesce(raw_rows, 0)), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(round_even(sum(size_mb), 2), 0.0) AS DOUBLE) AS total_size_mb
FROM manifest WHERE accepted
