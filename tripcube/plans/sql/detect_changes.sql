-- Latest-listing drops that are new or carry another etag than the ledger.
WITH latest AS (
  SELECT DISTINCT snapshot_id, object_key, etag, size_bytes, last_modified, listed_at FROM bucket_listings
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM bucket_listings)
)
SELECT l.object_key AS filename, l.etag, CASE WHEN f.filename IS NULL THEN 'new' ELSE 'updated' END AS reason
FROM latest l LEFT JOIN file_ledger f ON f.filename = l.object_key
WHERE l.object_key LIKE '%.parquet' AND (f.filename IS NULL OR f.etag <> l.etag)
