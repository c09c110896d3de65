-- standalone
SELECT source_file, 'ride_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ride_id IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE ride_id IS NOT NULL AND regexp_replace(ride_id, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'rideable_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rideable_type IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE rideable_type IS NOT NULL AND regexp_replace(rideable_type, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'started_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'ended_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ended_at IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'start_station_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE start_station_name IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'start_station_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE start_station_id IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE start_station_id IS NOT NULL AND regexp_replace(start_station_id, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'end_station_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE end_station_name IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'end_station_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE end_station_id IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE end_station_id IS NOT NULL AND regexp_replace(end_station_id, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'start_lat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE start_lat IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'start_lng' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE start_lng IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'end_lat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE end_lat IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'end_lng' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE end_lng IS NULL) AS BIGINT) AS null_values,
       CAST(0 AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
UNION ALL
SELECT source_file, 'member_casual' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE member_casual IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE member_casual IS NOT NULL AND regexp_replace(member_casual, '^[\s\x0B\x1C-\x1F\x85\pZ]+|[\s\x0B\x1C-\x1F\x85\pZ]+$', '', 'g') = '') AS BIGINT) AS blank_values
FROM trip_records GROUP BY source_file
