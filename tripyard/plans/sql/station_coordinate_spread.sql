, ends AS (
  SELECT start_station_id AS station_id, start_lat AS lat, start_lng AS lng FROM rec
  UNION ALL SELECT end_station_id, end_lat, end_lng FROM rec
)
SELECT station_id, CAST(count(*) AS BIGINT) AS endpoints,
       CAST(count(DISTINCT CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN [lat, lng] END) AS BIGINT) AS positions,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lng) AS min_lng, max(lng) AS max_lng
FROM ends WHERE station_id IS NOT NULL GROUP BY station_id
