-- Top 100 fare-per-mile cells of the latest month.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
k AS (
  SELECT c.month, z.Zone AS pickup_zone, CAST(hour(c.pickup_datetime) AS INT) AS hour_of_day,
         CAST(isodow(c.pickup_datetime) AS INT) AS day_of_week, c.base_passenger_fare / c.trip_miles AS dpm
  FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
  WHERE c.base_passenger_fare IS NOT NULL AND c.trip_miles > 0
)
SELECT pickup_zone, hour_of_day, day_of_week, quantile_cont(dpm, 0.5) AS median_dollars_per_mile,
       CAST(count(*) AS BIGINT) AS trip_count
FROM k WHERE month = (SELECT max(month) FROM k)
GROUP BY pickup_zone, hour_of_day, day_of_week
ORDER BY median_dollars_per_mile DESC NULLS LAST, pickup_zone ASC NULLS LAST, hour_of_day, day_of_week
LIMIT 100
