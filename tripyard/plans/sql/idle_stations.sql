SELECT s.station_id, s.station_name, s.lat, s.lng FROM stations s
WHERE s.station_id NOT IN (SELECT start_station_id FROM fact UNION SELECT end_station_id FROM fact)
