-- Exact median fare per mile and count per month, zone name, hour and ISO weekday.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT z.Zone AS pickup_zone, CAST(hour(c.pickup_datetime) AS INT) AS hour_of_day,
       CAST(isodow(c.pickup_datetime) AS INT) AS day_of_week,
       quantile_cont(c.base_passenger_fare / c.trip_miles, 0.5) AS median_dollars_per_mile,
       CAST(count(*) AS BIGINT) AS trip_count, c.month
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
WHERE c.base_passenger_fare IS NOT NULL AND c.trip_miles > 0
GROUP BY z.Zone, hour_of_day, day_of_week, c.month
