-- Shared cleaning steps over trip_records and landing_files, as named CTEs.
-- norm(x) is one pass of station ID normalization: strip white space, trailing
-- underscores, then a trailing '.' followed only by zeros; 'nan', 'None', '' -> NULL.
WITH
manifest_names AS (
  SELECT file_path, file_name, size_bytes, header,
         list_transform(string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
                        lambda n: regexp_replace(n, '^"(.*)"$', '\1')) AS names
  FROM landing_files
),
manifest_missing AS (
  SELECT file_path, file_name, size_bytes,
         list_filter(['ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name',
                      'start_station_id', 'end_station_name', 'end_station_id', 'start_lat',
                      'start_lng', 'end_lat', 'end_lng', 'member_casual'],
                     lambda x: NOT list_contains(coalesce(names, []::VARCHAR[]), x)) AS missing
  FROM manifest_names
),
file_rows AS (
  SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file
),
manifest AS (
  SELECT m.file_path, m.file_name,
         (strpos(m.file_path, '/') = 0 AND suffix(m.file_path, '.csv') AND m.size_bytes > 0
          AND len(m.missing) = 0) AS accepted,
         m.missing,
         round_even(m.size_bytes / 1048576.0, 2) AS size_mb,
         fr.n AS raw_rows
  FROM manifest_missing m LEFT JOIN file_rows fr ON fr.source_file = m.file_path
),
acc AS (
  SELECT t.* FROM trip_records t
  WHERE t.source_file IN (SELECT file_path FROM manifest WHERE accepted)
),
cat_rows AS (
  SELECT 'members' AS dimension, member_casual AS label, source_file, line_no FROM acc WHERE member_casual IS NOT NULL
  UNION ALL
  SELECT 'rideable' AS dimension, rideable_type AS label, source_file, line_no FROM acc WHERE rideable_type IS NOT NULL
),
cat_first AS (
  SELECT dimension, label, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY dimension, label ORDER BY source_file, line_no) AS rn FROM cat_rows
  ) WHERE rn = 1
),
categories AS (
  SELECT dimension, label,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY source_file, line_no) - 1 AS INTEGER) AS code
  FROM cat_first
),
kept AS (
  SELECT * FROM acc
  WHERE NOT (start_station_name IS NULL AND start_station_id IS NULL AND start_lat IS NULL AND start_lng IS NULL)
    AND NOT (end_station_name IS NULL AND end_station_id IS NULL AND end_lat IS NULL AND end_lng IS NULL)
),
start_ref AS (
  SELECT sr_lat, sr_lng, sr_name, sr_id FROM (
    SELECT start_lat AS sr_lat, start_lng AS sr_lng, start_station_name AS sr_name, start_station_id AS sr_id,
           row_number() OVER (PARTITION BY start_lat, start_lng ORDER BY source_file, line_no) AS rn
    FROM kept WHERE start_station_name IS NOT NULL AND start_station_id IS NOT NULL
  ) WHERE rn = 1
),
end_ref AS (
  SELECT er_id, er_name FROM (
    SELECT end_station_id AS er_id, end_station_name AS er_name,
           row_number() OVER (PARTITION BY end_station_id ORDER BY source_file, line_no) AS rn
    FROM kept WHERE end_station_name IS NOT NULL AND end_station_id IS NOT NULL
  ) WHERE rn = 1
),
rec_raw AS (
  SELECT k.ride_id, k.rideable_type, k.started_at, k.ended_at, k.member_casual, k.source_file, k.line_no,
         k.start_lat, k.start_lng, k.end_lat, k.end_lng,
         coalesce(k.start_station_name, s.sr_name) AS start_station_name,
         coalesce(k.start_station_id, s.sr_id) AS start_id_raw,
         coalesce(k.end_station_name, e.er_name) AS end_station_name,
         k.end_station_id AS end_id_raw
  FROM kept k
  LEFT JOIN start_ref s ON k.start_lat IS NOT DISTINCT FROM s.sr_lat AND k.start_lng IS NOT DISTINCT FROM s.sr_lng
  LEFT JOIN end_ref e ON k.end_station_id = e.er_id
),
rec AS (
  SELECT *, {{norm:start_id_raw}} AS start_station_id, {{norm:end_id_raw}} AS end_station_id FROM rec_raw
),
endpoints AS (
  SELECT 0 AS side, source_file, line_no, {{norm:start_station_id}} AS station_id, start_station_name AS station_name,
         round_even(start_lat * 10000, 0) / 10000 AS lat, round_even(start_lng * 10000, 0) / 10000 AS lng FROM rec
  UNION ALL
  SELECT 1 AS side, source_file, line_no, {{norm:end_station_id}} AS station_id, end_station_name AS station_name,
         round_even(end_lat * 10000, 0) / 10000 AS lat, round_even(end_lng * 10000, 0) / 10000 AS lng FROM rec
),
first_by_id AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY side, source_file, line_no) AS rn
    FROM endpoints WHERE station_id IS NOT NULL AND station_name IS NOT NULL
  ) WHERE rn = 1
),
stations_ordered AS (
  SELECT station_id, station_name, lat, lng, side, source_file, line_no FROM (
    SELECT station_id, station_name, lat, lng, side, source_file, line_no,
           row_number() OVER (PARTITION BY station_name, lat, lng ORDER BY side, source_file, line_no) AS rn2
    FROM first_by_id
  ) WHERE rn2 = 1
),
stations AS (
  SELECT station_id, station_name, lat, lng FROM stations_ordered
),
name_lookup AS (
  SELECT nl_name, nl_id FROM (
    SELECT station_name AS nl_name, station_id AS nl_id,
           row_number() OVER (PARTITION BY station_name ORDER BY side DESC, source_file DESC, line_no DESC) AS rn
    FROM stations_ordered
  ) WHERE rn = 1
),
pos_lookup AS (
  SELECT pl_lat, pl_lng, pl_id FROM (
    SELECT lat AS pl_lat, lng AS pl_lng, station_id AS pl_id,
           row_number() OVER (PARTITION BY lat, lng ORDER BY side DESC, source_file DESC, line_no DESC) AS rn
    FROM stations_ordered WHERE lat IS NOT NULL AND lng IS NOT NULL
  ) WHERE rn = 1
),
resolved_raw AS (
  SELECT r.*,
         coalesce(ps.pl_id, coalesce(r.start_station_id, ns.nl_id)) AS start_res_raw,
         coalesce(pe.pl_id, coalesce(r.end_station_id, ne.nl_id)) AS end_res_raw
  FROM rec r
  LEFT JOIN name_lookup ns ON r.start_station_name = ns.nl_name
  LEFT JOIN pos_lookup ps ON r.start_lat = ps.pl_lat AND r.start_lng = ps.pl_lng
  LEFT JOIN name_lookup ne ON r.end_station_name = ne.nl_name
  LEFT JOIN pos_lookup pe ON r.end_lat = pe.pl_lat AND r.end_lng = pe.pl_lng
),
resolved AS (
  SELECT ride_id, rideable_type, member_casual, started_at, ended_at, source_file, line_no,
         start_lat, start_lng, end_lat, end_lng, start_station_name, end_station_name,
         coalesce({{norm:start_res_raw}}, '-1') AS res_start_id,
         coalesce({{norm:end_res_raw}}, '-1') AS res_end_id
  FROM resolved_raw
),
fact_lineage AS (
  SELECT r.ride_id, cr.code AS rideable_type_id, cm.code AS member_type_id, r.started_at, r.ended_at,
         r.res_start_id AS start_station_id, r.res_end_id AS end_station_id,
         r.source_file, r.line_no, r.member_casual, r.rideable_type
  FROM resolved r
  LEFT JOIN (SELECT label, code FROM categories WHERE dimension = 'rideable') cr ON r.rideable_type = cr.label
  LEFT JOIN (SELECT label, code FROM categories WHERE dimension = 'members') cm ON r.member_casual = cm.label
),
fact AS (
  SELECT ride_id, rideable_type_id, member_type_id, started_at, ended_at, start_station_id, end_station_id
  FROM fact_lineage
),
enriched AS (
  SELECT f.ride_id, f.member_casual, f.rideable_type, f.started_at, f.start_station_id, f.end_station_id,
         s1.station_name AS start_station_name, s2.station_name AS end_station_name,
         CAST(hour(f.started_at) AS INTEGER) AS start_hour, dayname(f.started_at) AS weekday,
         CAST(isodow(f.started_at) AS INTEGER) AS weekday_num,
         CASE WHEN date_diff('second', f.started_at, f.ended_at) BETWEEN 60 AND 86400
              THEN date_diff('second', f.started_at, f.ended_at) END AS dur_sec,
         f.ended_at
  FROM fact_lineage f
  LEFT JOIN stations s1 ON f.start_station_id = s1.station_id
  LEFT JOIN stations s2 ON f.end_station_id = s2.station_id
),
enriched_min AS (
  SELECT *, dur_sec / 60.0 AS trip_duration_min FROM enriched
)
