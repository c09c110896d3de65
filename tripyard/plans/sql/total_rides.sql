SELECT CAST(count(*) AS BIGINT) AS rides FROM enriched_min
