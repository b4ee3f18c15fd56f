-- Exact wait histogram per drop, pickup location and pickup hour.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.filename, c.month, z.Zone AS pickup_zone, c.PULocationID AS location_id,
       CAST(hour(c.pickup_datetime) AS INT) AS hour_of_day,
       (epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6 AS wait_seconds,
       CAST(count(*) AS BIGINT) AS n
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
WHERE c.request_datetime IS NOT NULL AND c.pickup_datetime >= c.request_datetime
GROUP BY ALL
