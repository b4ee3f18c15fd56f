-- Drops each listing cycle processes when replayed from an empty ledger.
WITH d AS (SELECT DISTINCT snapshot_id, listed_at, object_key, etag FROM bucket_listings WHERE object_key LIKE '%.parquet'),
p AS (SELECT *, lag(etag) OVER (PARTITION BY object_key ORDER BY snapshot_id) AS prev FROM d)
SELECT snapshot_id, listed_at, object_key AS filename, etag,
       CASE WHEN prev IS NULL THEN 'new' ELSE 'updated' END AS reason
FROM p WHERE prev IS NULL OR prev <> etag
