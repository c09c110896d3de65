SELECT member_casual, CAST(count(*) AS BIGINT) AS rides FROM enriched_min GROUP BY member_casual
