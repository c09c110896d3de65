SELECT ride_id, rideable_type_id, member_type_id, started_at, ended_at, start_station_id, end_station_id FROM fact
