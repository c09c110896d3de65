SELECT source_file, line_no, ride_id, start_station_name, start_station_id, end_station_name, end_station_id FROM rec
