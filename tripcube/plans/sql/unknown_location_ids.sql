-- Ids used by current trips but missing from the lookup, per drop and role.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT filename, 'pickup' AS role, PULocationID AS location_id, CAST(count(*) AS BIGINT) AS trips
FROM cur WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zone_lookup)
GROUP BY ALL
UNION ALL
SELECT filename, 'dropoff' AS role, DOLocationID AS location_id, CAST(count(*) AS BIGINT) AS trips
FROM cur WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup)
GROUP BY ALL
