, existing AS (
  SELECT 'members' AS dimension, member_casual AS label, CAST(member_type_id AS INTEGER) AS code FROM dim_members
  UNION ALL SELECT 'rideable', rideable_type, CAST(ride_type_id AS INTEGER) FROM dim_rideable
), fresh AS (
  SELECT c.dimension, c.label, c.code FROM categories c
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.dimension = c.dimension AND e.label = c.label)
), base AS (SELECT dimension, max(code) + 1 AS b FROM existing GROUP BY dimension)
SELECT dimension, label, code FROM existing
UNION ALL
SELECT f.dimension, f.label,
       CAST(coalesce(base.b, 0) + row_number() OVER (PARTITION BY f.dimension ORDER BY f.code) - 1 AS INTEGER)
FROM fresh f LEFT JOIN base ON base.dimension = f.dimension
