, aliases AS (
  SELECT b.station_id, b.station_name, b.lat, b.lng FROM first_by_id b
  WHERE b.station_id NOT IN (SELECT station_id FROM stations)
), nodes AS (
  SELECT station_id, station_name, lat, lng FROM stations WHERE station_id IS NOT NULL
  UNION ALL SELECT * FROM aliases
), links AS (
  SELECT DISTINCT station_id, 'n:' || station_name AS link FROM nodes WHERE station_name IS NOT NULL
  UNION
  SELECT DISTINCT station_id, 'p:' || CAST(lat AS VARCHAR) || ',' || CAST(lng AS VARCHAR) FROM nodes
  WHERE lat IS NOT NULL AND lng IS NOT NULL
), edges AS (
  SELECT DISTINCT a.station_id AS a, b.station_id AS b FROM links a JOIN links b ON a.link = b.link
), reach AS (
  SELECT * FROM (
    WITH RECURSIVE r(a, b) AS (
      SELECT a, b FROM edges
      UNION
      SELECT r.a, e.b FROM r JOIN edges e ON r.b = e.a
    ) SELECT * FROM r
  )
)
SELECT a AS station_id, min(b) AS group_id, CAST(count(DISTINCT b) AS BIGINT) AS group_size
FROM reach GROUP BY a
