, counts AS (
  SELECT start_station_name AS station_name, count(*) AS rides FROM enriched_min
  WHERE start_station_name IS NOT NULL GROUP BY 1
)
SELECT CAST(max(rides) AS BIGINT) AS max_rides, CAST(min(rides) AS BIGINT) AS min_rides FROM counts
