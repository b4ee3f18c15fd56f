WITH newest AS (
  SELECT source_file, max(published_at) AS published_at FROM trip_records GROUP BY source_file
), trips AS (
  SELECT t.* FROM trip_records t JOIN newest USING (source_file, published_at)
),
rides AS (
  SELECT hvfhs_license_num AS who, pickup_datetime AS a, dropoff_datetime AS b FROM trips WHERE dropoff_datetime > pickup_datetime
), parts AS (
  -- Each trip's part of every day that it touches.
  SELECT who, d::date AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
  FROM rides, LATERAL (SELECT unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d)
), changes AS (
  SELECT who, day, moment, sum(change) AS change
  FROM (SELECT who, day, a AS moment, 1 AS change FROM parts UNION ALL SELECT who, day, b, -1 FROM parts) GROUP BY ALL
), levels AS (
  SELECT *, sum(change) OVER (PARTITION BY who, day ORDER BY moment) AS level FROM changes
), highest AS (
  SELECT who, day, max(level) AS level FROM levels GROUP BY ALL
)
SELECT l.day, l.who AS hvfhs_license_num, l.level::bigint AS peak_trips, min(l.moment) AS peak_from
FROM levels l JOIN highest h ON l.who IS NOT DISTINCT FROM h.who AND l.day = h.day AND l.level = h.level
GROUP BY ALL
