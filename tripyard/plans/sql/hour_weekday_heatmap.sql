SELECT weekday_num, weekday, start_hour, member_casual, CAST(count(*) AS BIGINT) AS rides
FROM enriched_min GROUP BY weekday_num, weekday, start_hour, member_casual
