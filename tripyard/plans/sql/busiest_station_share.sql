, counts AS (
  SELECT start_station_name AS station_name, count(*) AS rides FROM enriched_min GROUP BY 1
), named AS (
  SELECT n.station_name, coalesce(c.rides, 0) AS rides
  FROM (SELECT DISTINCT station_name FROM stations) n LEFT JOIN counts c ON n.station_name = c.station_name
), total AS (SELECT count(*) AS trips FROM enriched_min)
SELECT named.station_name, CAST(named.rides AS BIGINT) AS rides,
       CAST(named.rides AS DOUBLE) / CAST(total.trips AS DOUBLE) AS share
FROM named, total
WHERE total.trips > 0 AND named.rides = (SELECT max(rides) FROM named)
