, per AS (
  SELECT start_station_id, rideable_type, count(*) AS rides FROM enriched_min
  WHERE start_station_id <> '-1' GROUP BY 1, 2
)
SELECT start_station_id, rideable_type, CAST(rides AS BIGINT) AS rides,
       CAST(rides AS DOUBLE) / CAST(sum(rides) OVER (PARTITION BY start_station_id) AS DOUBLE) AS share
FROM per
