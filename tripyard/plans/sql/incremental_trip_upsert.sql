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
SELECT * FROM new_rows
UNION ALL
SELECT * FROM old_rows o
WHERE o.ride_id NOT IN (SELECT ride_id FROM new_rows WHERE ride_id IS NOT NULL)
UNION ALL
(SELECT * FROM old_rows WHERE ride_id IS NULL EXCEPT SELECT * FROM new_rows WHERE ride_id IS NULL)
