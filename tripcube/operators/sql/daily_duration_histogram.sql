-- Exact weekday rush-hour duration histogram per file month, pickup date and borough pair.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.month, CAST(c.pickup_datetime AS DATE) AS pickup_date, pz.Borough AS pickup_borough,
       dz.Borough AS dropoff_borough, c.trip_time, CAST(count(*) AS BIGINT) AS n
FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
           JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
WHERE c.trip_time IS NOT NULL AND isodow(c.pickup_datetime) <= 5 AND hour(c.pickup_datetime) IN (7, 8, 9, 16, 17, 18)
GROUP BY ALL
