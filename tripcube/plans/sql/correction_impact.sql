-- Surge cells that differ between the previous and the current version of republished drops.
WITH v AS (
  SELECT source_file, source_etag, published_at,
         row_number() OVER (PARTITION BY source_file ORDER BY published_at DESC) AS rk,
         count(*) OVER (PARTITION BY source_file) AS nv
  FROM (SELECT DISTINCT source_file, source_etag, published_at FROM trip_records)
),
cells AS (
  SELECT v.rk, nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month, z.Zone AS pickup_zone,
         CAST(hour(t.pickup_datetime) AS INT) AS hour_of_day, CAST(isodow(t.pickup_datetime) AS INT) AS day_of_week,
         quantile_cont(t.base_passenger_fare / t.trip_miles, 0.5) AS med, CAST(count(*) AS BIGINT) AS n
  FROM trip_records t
  JOIN v ON v.source_file = t.source_file AND v.source_etag = t.source_etag AND v.nv >= 2 AND v.rk <= 2
  JOIN zone_lookup z ON t.PULocationID = z.LocationID
  WHERE t.base_passenger_fare IS NOT NULL AND t.trip_miles > 0
  GROUP BY ALL
),
n AS (SELECT * FROM cells WHERE rk = 1),
o AS (SELECT * FROM cells WHERE rk = 2)
SELECT coalesce(n.month, o.month) AS month, coalesce(n.pickup_zone, o.pickup_zone) AS pickup_zone,
       coalesce(n.hour_of_day, o.hour_of_day) AS hour_of_day, coalesce(n.day_of_week, o.day_of_week) AS day_of_week,
       o.med AS old_median, n.med AS new_median, o.n AS old_count, n.n AS new_count
FROM n FULL JOIN o ON n.month = o.month AND n.pickup_zone IS NOT DISTINCT FROM o.pickup_zone
                   AND n.hour_of_day IS NOT DISTINCT FROM o.hour_of_day AND n.day_of_week IS NOT DISTINCT FROM o.day_of_week
WHERE o.med IS DISTINCT FROM n.med OR o.n IS DISTINCT FROM n.n
