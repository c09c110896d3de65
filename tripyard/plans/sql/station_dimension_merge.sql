SELECT station_id, station_name, CAST(lat AS DECIMAL(7,4)) AS lat, CAST(lng AS DECIMAL(7,4)) AS lng FROM stations
UNION ALL
SELECT d.station_id, d.station_name, CAST(d.lat AS DECIMAL(7,4)), CAST(d.lng AS DECIMAL(7,4)) FROM dim_stations d
WHERE d.station_id NOT IN (SELECT station_id FROM stations)
