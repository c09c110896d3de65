SELECT source_file, line_no, ride_id, res_start_id AS start_station_id, res_end_id AS end_station_id FROM resolved
