, routes AS (
  SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS rides
  FROM enriched_min WHERE start_station_id <> '-1' AND end_station_id <> '-1' GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY rides DESC) AS INTEGER) AS rnk FROM routes
)
SELECT r.start_station_id, r.end_station_id, s1.station_name AS start_station_name,
       s2.station_name AS end_station_name, r.rides, r.rnk AS rank
FROM ranked r
LEFT JOIN stations s1 ON r.start_station_id = s1.station_id
LEFT JOIN stations s2 ON r.end_station_id = s2.station_id
WHERE r.rnk <= 10
