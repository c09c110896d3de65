SELECT 'trips' AS table_name, ride_id AS row_key, 'ride_id' AS column_name, CAST(length(ride_id) AS INTEGER) AS length
FROM fact WHERE length(ride_id) > 50
UNION ALL SELECT 'trips', ride_id, 'start_station_id', CAST(length(start_station_id) AS INTEGER) FROM fact WHERE length(start_station_id) > 20
UNION ALL SELECT 'trips', ride_id, 'end_station_id', CAST(length(end_station_id) AS INTEGER) FROM fact WHERE length(end_station_id) > 20
UNION ALL SELECT 'stations', station_id, 'station_id', CAST(length(station_id) AS INTEGER) FROM stations WHERE length(station_id) > 20
UNION ALL SELECT 'stations', station_id, 'station_name', CAST(length(station_name) AS INTEGER) FROM stations WHERE length(station_name) > 100
UNION ALL SELECT 'members', label, 'member_casual', CAST(length(label) AS INTEGER) FROM categories WHERE dimension = 'members' AND length(label) > 20
UNION ALL SELECT 'rideable', label, 'rideable_type', CAST(length(label) AS INTEGER) FROM categories WHERE dimension = 'rideable' AND length(label) > 20
