, u AS (
  SELECT count(*) AS trips, count(*) FILTER (WHERE start_station_id = '-1') AS unknown_starts,
         count(*) FILTER (WHERE end_station_id = '-1') AS unknown_ends FROM fact
)
SELECT CAST(trips AS BIGINT) AS trips, CAST(unknown_starts AS BIGINT) AS unknown_starts,
       CAST(unknown_ends AS BIGINT) AS unknown_ends,
       CASE WHEN trips = 0 THEN 0.0
            ELSE 100.0 * (CAST(unknown_starts + unknown_ends AS DOUBLE) / CAST(2 * trips AS DOUBLE)) END AS unknown_pct
FROM u
