-- Listing history of every object version.
WITH d AS (SELECT DISTINCT snapshot_id, listed_at, object_key, etag, size_bytes, last_modified FROM bucket_listings),
v AS (
  SELECT object_key, etag, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
         arg_min(listed_at, snapshot_id) AS first_listed_at, arg_max(listed_at, snapshot_id) AS last_listed_at,
         CAST(count(DISTINCT snapshot_id) AS BIGINT) AS listings, arg_max(size_bytes, snapshot_id) AS size_bytes,
         arg_max(last_modified, snapshot_id) AS last_modified
  FROM d GROUP BY object_key, etag
)
SELECT v.*, v.last_snapshot_id = (SELECT max(snapshot_id) FROM d) AS in_latest,
       EXISTS (SELECT 1 FROM v o WHERE o.object_key = v.object_key AND o.etag <> v.etag
               AND o.last_snapshot_id > v.last_snapshot_id) AS superseded
FROM v
