-- Change detection that also marks every drop when the lookup's etag changed.
WITH latest AS (
  SELECT DISTINCT snapshot_id, object_key, etag, size_bytes, last_modified, listed_at FROM bucket_listings
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM bucket_listings)
),
lk AS (
  SELECT (SELECT max(etag) FROM latest WHERE object_key = 'taxi_zone_lookup.csv') AS listed,
         (SELECT max(etag) FROM file_ledger WHERE filename = 'taxi_zone_lookup.csv') AS seen
)
SELECT l.object_key AS filename, l.etag,
       CASE WHEN f.filename IS NULL THEN 'new' WHEN f.etag <> l.etag THEN 'updated' ELSE 'lookup' END AS reason
FROM latest l LEFT JOIN file_ledger f ON f.filename = l.object_key, lk
WHERE l.object_key LIKE '%.parquet'
  AND (f.filename IS NULL OR f.etag <> l.etag OR (lk.listed IS NOT NULL AND (lk.seen IS NULL OR lk.seen <> lk.listed)))
