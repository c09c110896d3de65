SELECT ride_id, member_casual, rideable_type, started_at, start_station_id, end_station_id,
       start_station_name, end_station_name, start_hour, weekday, weekday_num, trip_duration_min
FROM enriched_min
