SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(dur_sec) AS DOUBLE) / count(dur_sec) / 60.0 AS avg_duration_min
FROM enriched_min WHERE start_station_id <> '-1' AND end_station_id <> '-1'
GROUP BY 1, 2
