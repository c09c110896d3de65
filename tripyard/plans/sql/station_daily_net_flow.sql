, dep AS (
  SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS flow_date, count(*) AS n
  FROM fact WHERE start_station_id <> '-1' AND started_at IS NOT NULL GROUP BY 1, 2
), arr AS (
  SELECT end_station_id AS station_id, CAST(ended_at AS DATE) AS flow_date, count(*) AS n
  FROM fact WHERE end_station_id <> '-1' AND ended_at IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.flow_date, a.flow_date) AS flow_date,
       CAST(coalesce(d.n, 0) AS BIGINT) AS departures, CAST(coalesce(a.n, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(a.n, 0) - coalesce(d.n, 0) AS BIGINT) AS net
FROM dep d FULL OUTER JOIN arr a ON d.station_id = a.station_id AND d.flow_date = a.flow_date
