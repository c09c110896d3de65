, counts AS (
  SELECT start_station_name AS station_name, count(*) AS rides FROM enriched_min GROUP BY 1
), entries AS (
  SELECT n.station_name, coalesce(c.rides, 0) AS rides
  FROM (SELECT DISTINCT station_name FROM stations) n LEFT JOIN counts c ON n.station_name = c.station_name
  UNION ALL
  SELECT station_name, rides FROM counts WHERE station_name IS NULL
), ranked AS (
  SELECT station_name, CAST(rides AS BIGINT) AS rides,
         CAST(dense_rank() OVER (ORDER BY rides DESC) AS INTEGER) AS rank_desc,
         CAST(dense_rank() OVER (ORDER BY rides ASC) AS INTEGER) AS rank_asc
  FROM entries
)
SELECT 'All Stations' AS view_type, * FROM ranked
UNION ALL SELECT 'Top 10 Busy', * FROM ranked WHERE rank_desc <= 10
UNION ALL SELECT 'Bottom 10 Busy', * FROM ranked WHERE rank_asc <= 10
