SELECT CAST(count(DISTINCT station_id) AS BIGINT) AS station_ids,
       CAST(count(DISTINCT station_name) AS BIGINT) AS station_names FROM stations
