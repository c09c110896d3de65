SELECT CAST(started_at AS DATE) AS ride_date, member_casual, CAST(count(*) AS BIGINT) AS rides,
       coalesce(CAST(sum(dur_sec) AS DOUBLE) / 60.0, 0.0) AS minutes
FROM enriched_min GROUP BY 1, 2
