SELECT member_casual,
       CASE WHEN trip_duration_min IS NULL THEN 'invalid'
            WHEN trip_duration_min < 5 THEN '1-5'
            WHEN trip_duration_min < 10 THEN '5-10'
            WHEN trip_duration_min < 20 THEN '10-20'
            WHEN trip_duration_min < 30 THEN '20-30'
            WHEN trip_duration_min < 60 THEN '30-60'
            WHEN trip_duration_min < 120 THEN '60-120'
            ELSE '120-1440' END AS band,
       CAST(count(*) AS BIGINT) AS rides
FROM enriched_min GROUP BY 1, 2
