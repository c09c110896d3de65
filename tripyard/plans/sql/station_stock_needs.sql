, moves AS (
  SELECT start_station_id AS station_id, started_at AS moment, -1 AS bikes FROM fact
  UNION ALL SELECT end_station_id, ended_at, 1 FROM fact
), moments AS (
  SELECT station_id, CAST(moment AS DATE) AS flow_date, moment, sum(bikes) AS bikes
  FROM moves WHERE station_id <> '-1' AND moment IS NOT NULL GROUP BY 1, 2, 3
), balances AS (
  SELECT *, sum(bikes) OVER (PARTITION BY station_id, flow_date ORDER BY moment) AS balance FROM moments
), lows AS (
  SELECT *, min(balance) OVER (PARTITION BY station_id, flow_date) AS lowest FROM balances
)
SELECT station_id, flow_date, CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed,
       min(moment) FILTER (WHERE balance = lowest AND lowest < 0) AS emptiest_at
FROM lows GROUP BY station_id, flow_date
