, vals AS (
  SELECT member_casual, dur_sec, count(*) AS n FROM enriched_min WHERE dur_sec IS NOT NULL GROUP BY 1, 2
), cum AS (
  SELECT member_casual, dur_sec,
         sum(n) OVER (PARTITION BY member_casual ORDER BY dur_sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         sum(n) OVER (PARTITION BY member_casual) AS total
  FROM vals
)
SELECT member_casual, CAST(max(total) AS BIGINT) AS valid_rides,
       min(dur_sec) FILTER (WHERE c * 100 >= total * 50) / 60.0 AS p50_min,
       min(dur_sec) FILTER (WHERE c * 100 >= total * 90) / 60.0 AS p90_min,
       min(dur_sec) FILTER (WHERE c * 100 >= total * 99) / 60.0 AS p99_min
FROM cum GROUP BY member_casual
