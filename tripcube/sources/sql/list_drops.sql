-- Monthly drops of the latest listing.
WITH latest AS (
  SELECT DISTINCT snapshot_id, object_key, etag, size_bytes, last_modified, listed_at FROM bucket_listings
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM bucket_listings)
)
SELECT object_key AS filename, nullif(regexp_extract(object_key, '\d{4}-\d{2}'), '') AS month, etag, size_bytes, last_modified
FROM latest WHERE object_key LIKE '%.parquet'
