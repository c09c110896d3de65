SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'stations', CAST(count(*) AS BIGINT) FROM stations
UNION ALL SELECT 'members', CAST(count(*) AS BIGINT) FROM categories WHERE dimension = 'members'
UNION ALL SELECT 'rideable', CAST(count(*) AS BIGINT) FROM categories WHERE dimension = 'rideable'
