SELECT station_id, station_name, lat, lng FROM stations
