, ends AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, started_at FROM rec
  UNION ALL SELECT end_station_id, end_station_name, started_at FROM rec
)
SELECT station_id, station_name, CAST(count(*) AS BIGINT) AS endpoints,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM ends WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2
