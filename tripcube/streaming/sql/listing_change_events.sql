-- Objects added, republished or removed between consecutive listings.
WITH d AS (SELECT DISTINCT snapshot_id, listed_at, object_key, etag FROM bucket_listings),
s AS (SELECT DISTINCT snapshot_id, listed_at FROM d),
p AS (SELECT snapshot_id, listed_at, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev FROM s),
cur AS (SELECT d.*, p.prev FROM d JOIN p USING (snapshot_id)),
before AS (SELECT p.snapshot_id, p.listed_at, d.object_key, d.etag FROM p JOIN d ON d.snapshot_id = p.prev)
SELECT coalesce(c.snapshot_id, b.snapshot_id) AS snapshot_id, coalesce(c.listed_at, b.listed_at) AS listed_at,
       coalesce(c.object_key, b.object_key) AS object_key, coalesce(c.etag, b.etag) AS etag,
       CASE WHEN b.object_key IS NULL THEN 'added' WHEN c.object_key IS NULL THEN 'removed' ELSE 'changed' END AS event
FROM cur c FULL JOIN before b ON c.snapshot_id = b.snapshot_id AND c.object_key = b.object_key
WHERE b.object_key IS NULL OR c.object_key IS NULL OR c.etag <> b.etag
