, per AS (
  SELECT member_casual, start_station_name AS station_name, count(*) AS rides FROM enriched_min
  WHERE member_casual IS NOT NULL AND start_station_name IS NOT NULL GROUP BY 1, 2
)
SELECT member_casual, station_name, CAST(rides AS BIGINT) AS rides,
       CAST(dense_rank() OVER (PARTITION BY member_casual ORDER BY rides DESC) AS INTEGER) AS rank
FROM per
