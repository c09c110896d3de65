, per AS (
  SELECT start_station_id, start_hour, count(*) AS n FROM enriched_min
  WHERE start_station_id <> '-1' GROUP BY 1, 2
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY start_station_id) AS total,
         row_number() OVER (PARTITION BY start_station_id ORDER BY n DESC, start_hour ASC) AS rn
  FROM per
)
SELECT start_station_id, CAST(total AS BIGINT) AS rides, CAST(start_hour AS INTEGER) AS peak_hour,
       CAST(n AS BIGINT) AS peak_rides
FROM ranked WHERE rn = 1
