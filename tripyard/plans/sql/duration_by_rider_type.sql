, per AS (
  SELECT member_casual, CAST(count(*) AS BIGINT) AS rides,
         CAST(sum(dur_sec) AS DOUBLE) / count(dur_sec) / 60.0 AS avg_duration_min
  FROM enriched_min GROUP BY member_casual
), pair AS (
  SELECT max(avg_duration_min) FILTER (WHERE member_casual = 'casual') AS c,
         max(avg_duration_min) FILTER (WHERE member_casual = 'member') AS m FROM per
)
SELECT per.member_casual, per.rides, per.avg_duration_min,
       CASE WHEN pair.m <> 0 THEN pair.c / pair.m - 1.0 END AS casual_vs_member
FROM per, pair
