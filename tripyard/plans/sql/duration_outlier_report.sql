SELECT member_casual,
       CASE WHEN started_at IS NULL THEN 'missing start'
            WHEN ended_at IS NULL THEN 'missing end'
            WHEN date_diff('second', started_at, ended_at) < 0 THEN 'negative'
            WHEN date_diff('second', started_at, ended_at) < 60 THEN 'under 1 minute'
            WHEN date_diff('second', started_at, ended_at) > 86400 THEN 'over 24 hours'
            ELSE 'valid' END AS duration_status,
       CAST(count(*) AS BIGINT) AS rides
FROM enriched_min GROUP BY 1, 2
