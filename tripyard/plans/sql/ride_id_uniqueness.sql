SELECT ride_id, CAST(count(*) AS BIGINT) AS copies FROM kept GROUP BY ride_id HAVING count(*) > 1
