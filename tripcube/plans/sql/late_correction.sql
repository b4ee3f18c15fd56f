-- Surge cells of the months whose listed drop carries another etag than the ledger, from the listed version.
WITH latest AS (
  SELECT DISTINCT object_key, etag FROM bucket_listings WHERE snapshot_id = (SELECT max(snapshot_id) FROM bucket_listings)
),
fixed AS (
  SELECT l.object_key, l.etag FROM latest l JOIN file_ledger f ON f.filename = l.object_key
  WHERE l.object_key LIKE '%.parquet' AND f.etag <> l.etag
)
SELECT nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month, z.Zone AS pickup_zone,
       CAST(hour(t.pickup_datetime) AS INT) AS hour_of_day, CAST(isodow(t.pickup_datetime) AS INT) AS day_of_week,
       quantile_cont(t.base_passenger_fare / t.trip_miles, 0.5) AS median_dollars_per_mile,
       CAST(count(*) AS BIGINT) AS trip_count
FROM trip_records t JOIN fixed ON t.source_file = fixed.object_key AND t.source_etag = fixed.etag
JOIN zone_lookup z ON t.PULocationID = z.LocationID
WHERE t.base_passenger_fare IS NOT NULL AND t.trip_miles > 0
GROUP BY ALL
