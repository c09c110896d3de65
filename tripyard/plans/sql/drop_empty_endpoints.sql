SELECT source_file, line_no, ride_id FROM kept
