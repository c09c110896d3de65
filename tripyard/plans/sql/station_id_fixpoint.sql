-- standalone
WITH RECURSIVE raw AS (
  SELECT DISTINCT x AS raw_id FROM (
    SELECT start_station_id AS x FROM trip_records UNION ALL SELECT end_station_id FROM trip_records
  ) WHERE x IS NOT NULL
), passes(raw_id, v, n, stable) AS (
  SELECT raw_id, raw_id, 0, false FROM raw
  UNION ALL
  SELECT raw_id,
         CASE WHEN v IS NULL OR {{norm:v}} IS NOT DISTINCT FROM v THEN v ELSE {{norm:v}} END,
         CASE WHEN v IS NULL OR {{norm:v}} IS NOT DISTINCT FROM v THEN n ELSE n + 1 END,
         v IS NULL OR {{norm:v}} IS NOT DISTINCT FROM v
  FROM passes WHERE NOT stable
)
SELECT raw_id, v AS final_id, CAST(n AS INTEGER) AS passes FROM passes WHERE stable
