WITH newest AS (
  SELECT source_file, max(published_at) AS published_at FROM trip_records GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_records t JOIN newest USING (source_file, published_at)
),
alone AS (
  SELECT regexp_extract(source_file, '\d{4}-\d{2}') AS month, pu.Zone AS pickup_zone, d.Zone AS dropoff_zone, pickup_datetime AS pickup
  FROM (SELECT DISTINCT * FROM trips) JOIN zone_lookup pu ON PULocationID = pu.LocationID JOIN zone_lookup d ON DOLocationID = d.LocationID
  WHERE shared_match_flag IS DISTINCT FROM 'Y' AND pickup_datetime IS NOT NULL
), gaps AS (
  SELECT *, coalesce(pickup - lag(pickup) OVER w > INTERVAL 5 MINUTE, false)::int AS apart
  FROM alone WINDOW w AS (PARTITION BY month, pickup_zone, dropoff_zone ORDER BY pickup)
), runs AS (
  SELECT *, sum(apart) OVER (PARTITION BY month, pickup_zone, dropoff_zone ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS run FROM gaps
), sizes AS (
  SELECT month, pickup_zone, dropoff_zone, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT month, pickup_zone, dropoff_zone, sum(n)::bigint AS trips_alone, sum(n // 2 * 2)::bigint AS shareable_trips
FROM sizes GROUP BY ALL
