-- Exact fare-per-mile histogram per file month, pickup date, zone name and hour.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.month, CAST(c.pickup_datetime AS DATE) AS pickup_date, z.Zone AS pickup_zone,
       CAST(hour(c.pickup_datetime) AS INT) AS hour_of_day,
       c.base_passenger_fare / c.trip_miles AS dollars_per_mile, CAST(count(*) AS BIGINT) AS n
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
WHERE c.base_passenger_fare IS NOT NULL AND c.trip_miles > 0
GROUP BY ALL
