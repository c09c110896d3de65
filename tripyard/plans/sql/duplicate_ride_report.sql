-- standalone
SELECT ride_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  list_filter([
    CASE WHEN count(DISTINCT ride_id) > 1 OR (count(ride_id) > 0 AND count(ride_id) < count(*)) THEN 'ride_id' END,
    CASE WHEN count(DISTINCT rideable_type) > 1 OR (count(rideable_type) > 0 AND count(rideable_type) < count(*)) THEN 'rideable_type' END,
    CASE WHEN count(DISTINCT started_at) > 1 OR (count(started_at) > 0 AND count(started_at) < count(*)) THEN 'started_at' END,
    CASE WHEN count(DISTINCT ended_at) > 1 OR (count(ended_at) > 0 AND count(ended_at) < count(*)) THEN 'ended_at' END,
    CASE WHEN count(DISTINCT start_station_name) > 1 OR (count(start_station_name) > 0 AND count(start_station_name) < count(*)) THEN 'start_station_name' END,
    CASE WHEN count(DISTINCT start_station_id) > 1 OR (count(start_station_id) > 0 AND count(start_station_id) < count(*)) THEN 'start_station_id' END,
    CASE WHEN count(DISTINCT end_station_name) > 1 OR (count(end_station_name) > 0 AND count(end_station_name) < count(*)) THEN 'end_station_name' END,
    CASE WHEN count(DISTINCT end_station_id) > 1 OR (count(end_station_id) > 0 AND count(end_station_id) < count(*)) THEN 'end_station_id' END,
    CASE WHEN count(DISTINCT start_lat) > 1 OR (count(start_lat) > 0 AND count(start_lat) < count(*)) THEN 'start_lat' END,
    CASE WHEN count(DISTINCT start_lng) > 1 OR (count(start_lng) > 0 AND count(start_lng) < count(*)) THEN 'start_lng' END,
    CASE WHEN count(DISTINCT end_lat) > 1 OR (count(end_lat) > 0 AND count(end_lat) < count(*)) THEN 'end_lat' END,
    CASE WHEN count(DISTINCT end_lng) > 1 OR (count(end_lng) > 0 AND count(end_lng) < count(*)) THEN 'end_lng' END,
    CASE WHEN count(DISTINCT member_casual) > 1 OR (count(member_casual) > 0 AND count(member_casual) < count(*)) THEN 'member_casual' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM trip_records WHERE ride_id IS NOT NULL
GROUP BY ride_id HAVING count(*) > 1
