WITH drops AS (
  SELECT DISTINCT snapshot_id, listed_at, object_key, etag, regexp_extract(object_key, '\d{4}-\d{2}') AS month
  FROM bucket_listings WHERE suffix(object_key, '.parquet')
), pickups AS (
  SELECT snapshot_id, listed_at::date - pickup_datetime::date AS ago
  FROM drops JOIN trip_records ON source_file = object_key AND source_etag = etag
), trips AS (
  SELECT snapshot_id, count(*) FILTER (ago BETWEEN 1 AND 30) AS wait_trips, count(*) FILTER (ago BETWEEN 1 AND 90) AS shared_trips
  FROM pickups GROUP BY snapshot_id
), days AS (
  SELECT DISTINCT snapshot_id, ago FROM drops, range(1, 91) r(ago) WHERE strftime(listed_at::date - ago::int, '%Y-%m') = month
), covered AS (
  SELECT snapshot_id, count(*) FILTER (ago <= 30) AS wait_days, count(*) AS shared_days FROM days GROUP BY snapshot_id
), complete AS (
  SELECT snapshot_id, max(month) AS surge_month FROM drops
  WHERE (month || '-01')::date + INTERVAL 1 MONTH <= listed_at GROUP BY snapshot_id
)
SELECT DISTINCT snapshot_id, listed_at, surge_month, coalesce(wait_days, 0)::int AS wait_days, coalesce(wait_trips, 0) AS wait_trips,
       coalesce(shared_days, 0)::int AS shared_days, coalesce(shared_trips, 0) AS shared_trips
FROM bucket_listings LEFT JOIN trips USING (snapshot_id) LEFT JOIN covered USING (snapshot_id) LEFT JOIN complete USING (snapshot_id)
