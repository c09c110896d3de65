SELECT b.station_id, b.station_name, b.lat, b.lng, s.station_id AS kept_station_id
FROM first_by_id b
LEFT JOIN stations s ON b.station_name IS NOT DISTINCT FROM s.station_name
  AND b.lat IS NOT DISTINCT FROM s.lat AND b.lng IS NOT DISTINCT FROM s.lng
WHERE b.station_id NOT IN (SELECT station_id FROM stations)
