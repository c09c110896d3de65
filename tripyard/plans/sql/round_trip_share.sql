, per AS (
  SELECT member_casual, count(*) AS rides,
         count(*) FILTER (WHERE start_station_id = end_station_id AND start_station_id <> '-1') AS round_trips
  FROM enriched_min GROUP BY member_casual
)
SELECT member_casual, CAST(rides AS BIGINT) AS rides, CAST(round_trips AS BIGINT) AS round_trips,
       CASE WHEN rides = 0 THEN 0.0 ELSE CAST(round_trips AS DOUBLE) / CAST(rides AS DOUBLE) END AS share
FROM per
