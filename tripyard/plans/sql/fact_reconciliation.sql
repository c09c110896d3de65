, existing AS (
  SELECT 'members' AS dimension, member_casual AS label, CAST(member_type_id AS INTEGER) AS code FROM dim_members
  UNION ALL SELECT 'rideable', rideable_type, CAST(ride_type_id AS INTEGER) FROM dim_rideable
), fresh AS (
  SELECT c.dimension, c.label, c.code FROM categories c
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.dimension = c.dimension AND e.label = c.label)
), base AS (SELECT dimension, max(code) + 1 AS b FROM existing GROUP BY dimension),
merged AS (
  SELECT dimension, label, code FROM existing
  UNION ALL
  SELECT f.dimension, f.label,
         CAST(coalesce(base.b, 0) + row_number() OVER (PARTITION BY f.dimension ORDER BY f.code) - 1 AS INTEGER)
  FROM fresh f LEFT JOIN base ON base.dimension = f.dimension
), new_rows AS (
  SELECT f.ride_id, r.code AS rideable_type_id, m.code AS member_type_id, f.started_at, f.ended_at,
         f.start_station_id, f.end_station_id
  FROM fact_lineage f
  LEFT JOIN (SELECT label, code FROM merged WHERE dimension = 'rideable') r ON f.rideable_type = r.label
  LEFT JOIN (SELECT label, code FROM merged WHERE dimension = 'members') m ON f.member_casual = m.label
), old_rows AS (
  SELECT DISTINCT ride_id, rideable_type_id, member_type_id, started_at, ended_at, start_station_id, end_station_id
  FROM fact_trips
)
, pairs AS (
  SELECT coalesce(n.ride_id, o.ride_id) AS rid, n.is_new, o.is_old, n.ride_id AS n_ride_id, n.rideable_type_id AS n_rideable_type_id, n.member_type_id AS n_member_type_id, n.started_at AS n_started_at, n.ended_at AS n_ended_at, n.start_station_id AS n_start_station_id, n.end_station_id AS n_end_station_id, o.ride_id AS o_ride_id, o.rideable_type_id AS o_rideable_type_id, o.member_type_id AS o_member_type_id, o.started_at AS o_started_at, o.ended_at AS o_ended_at, o.start_station_id AS o_start_station_id, o.end_station_id AS o_end_station_id
  FROM (SELECT *, true AS is_new FROM new_rows) n
  FULL OUTER JOIN (SELECT *, true AS is_old FROM old_rows) o ON n.ride_id IS NOT DISTINCT FROM o.ride_id
), per AS (
  SELECT rid AS ride_id, bool_or(coalesce(is_new, false)) AS any_new, bool_or(coalesce(is_old, false)) AS any_old,
    list_filter([
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_ride_id IS DISTINCT FROM o_ride_id, false)) THEN 'ride_id' END,
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_rideable_type_id IS DISTINCT FROM o_rideable_type_id, false)) THEN 'rideable_type_id' END,
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_member_type_id IS DISTINCT FROM o_member_type_id, false)) THEN 'member_type_id' END,
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_started_at IS DISTINCT FROM o_started_at, false)) THEN 'started_at' END,
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_ended_at IS DISTINCT FROM o_ended_at, false)) THEN 'ended_at' END,
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_start_station_id IS DISTINCT FROM o_start_station_id, false)) THEN 'start_station_id' END,
      CASE WHEN bool_or(coalesce(is_new AND is_old AND n_end_station_id IS DISTINCT FROM o_end_station_id, false)) THEN 'end_station_id' END
    ], lambda x: x IS NOT NULL) AS diffs
  FROM pairs GROUP BY rid
)
SELECT ride_id,
       CASE WHEN any_new AND NOT any_old THEN 'new' WHEN NOT any_new THEN 'only_old'
            WHEN len(diffs) = 0 THEN 'unchanged' ELSE 'changed' END AS status,
       CASE WHEN any_new AND any_old AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM per
