, sliced AS (SELECT strftime(started_at, '%Y-%m') AS month, * FROM enriched_min)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(weekday_num) = 0 THEN 'weekday_num' END,
                 CASE WHEN grouping(start_hour) = 0 THEN 'start_hour' END,
                 CASE WHEN grouping(rideable_type) = 0 THEN 'rideable_type' END) AS sliced_by,
       month, CAST(weekday_num AS INTEGER) AS weekday_num, CAST(start_hour AS INTEGER) AS start_hour, rideable_type,
       count(*) AS rides, CAST(sum(dur_sec) AS DOUBLE) / count(dur_sec) / 60.0 AS avg_duration_min,
       CAST(count(*) FILTER (WHERE member_casual = 'member') AS DOUBLE) / count(*) AS member_share
FROM sliced GROUP BY CUBE (month, weekday_num, start_hour, rideable_type) HAVING count(*) > 0
