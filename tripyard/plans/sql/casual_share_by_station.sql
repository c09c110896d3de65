, per AS (
  SELECT start_station_id, count(*) AS rides, count(*) FILTER (WHERE member_casual = 'casual') AS casual_rides
  FROM enriched_min WHERE start_station_id <> '-1' GROUP BY 1
)
SELECT start_station_id, CAST(rides AS BIGINT) AS rides, CAST(casual_rides AS BIGINT) AS casual_rides,
       CAST(casual_rides AS DOUBLE) / CAST(rides AS DOUBLE) AS casual_share
FROM per
