-- Every fare-per-mile value per drop, pickup location, hour and ISO weekday (values sorted).
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.filename, z.Zone AS pickup_zone, z.Borough AS pickup_borough, c.PULocationID AS location_id,
       CAST(hour(c.pickup_datetime) AS INT) AS hour_of_day, CAST(isodow(c.pickup_datetime) AS INT) AS day_of_week,
       list_sort(array_agg(c.base_passenger_fare / c.trip_miles)) AS dpm_values
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
WHERE c.base_passenger_fare IS NOT NULL AND c.trip_miles > 0
GROUP BY ALL
