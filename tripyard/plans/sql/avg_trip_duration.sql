SELECT CAST(sum(dur_sec) AS DOUBLE) / count(dur_sec) / 60.0 AS avg_duration_min FROM enriched_min
