SELECT strftime(started_at, '%Y-%m') AS month, member_casual, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(dur_sec) AS DOUBLE) / count(dur_sec) / 60.0 AS avg_duration_min
FROM enriched_min GROUP BY 1, 2
