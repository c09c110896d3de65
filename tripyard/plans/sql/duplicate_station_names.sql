SELECT station_id, station_name, lat, lng, name_count FROM (
  SELECT s.*, CAST(count(*) OVER (PARTITION BY station_name) AS BIGINT) AS name_count FROM stations s
) WHERE name_count > 1
