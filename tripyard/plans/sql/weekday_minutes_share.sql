, per AS (
  SELECT weekday_num, weekday, member_casual, coalesce(sum(dur_sec), 0) AS secs
  FROM enriched_min GROUP BY weekday_num, weekday, member_casual
), tot AS (
  SELECT *, sum(secs) OVER (PARTITION BY weekday_num, weekday) AS day_secs FROM per
)
SELECT weekday_num, weekday, member_casual, CAST(secs AS DOUBLE) / 60.0 AS minutes,
       CASE WHEN day_secs = 0 THEN 0.0 ELSE CAST(secs AS DOUBLE) / CAST(day_secs AS DOUBLE) END AS share
FROM tot
