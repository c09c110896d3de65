, m AS (SELECT count(*) FILTER (WHERE member_casual = 'member') AS member_rides, count(*) AS rides FROM enriched_min)
SELECT CAST(member_rides AS BIGINT) AS member_rides, CAST(rides AS BIGINT) AS rides,
       CASE WHEN rides = 0 THEN 0.0 ELSE CAST(member_rides AS DOUBLE) / CAST(rides AS DOUBLE) END AS member_share
FROM m
