WITH newest AS (
  SELECT source_file, max(published_at) AS published_at FROM trip_records GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_records t JOIN newest USING (source_file, published_at)
),
ends AS (
  SELECT z.Zone AS zone, pickup_datetime AS moment, 1 AS change FROM trips JOIN zone_lookup z ON PULocationID = z.LocationID
  UNION ALL
  SELECT z.Zone, dropoff_datetime, -1 FROM trips JOIN zone_lookup z ON DOLocationID = z.LocationID
), levels AS (
  -- At one moment drop-offs come first, so -1 sorts before 1.
  SELECT *, sum(change) OVER (PARTITION BY zone, moment::date ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS level
  FROM ends WHERE moment IS NOT NULL
)
SELECT moment::date AS day, zone, count(*) FILTER (change = 1) AS pickups, count(*) FILTER (change = -1) AS dropoffs,
       greatest(max(level), 0)::bigint AS cars_needed, (greatest(max(level), 0) - sum(change))::bigint AS cars_left
FROM levels GROUP BY ALL
