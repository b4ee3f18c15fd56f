-- Worst 25 zones by p90 wait at hour 8 over pickup dates 2024-12-02 to 2024-12-31.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT z.Zone AS pickup_zone,
       quantile_cont((epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6, 0.5) AS p50,
       quantile_cont((epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6, 0.9) AS p90,
       CAST(count(*) AS BIGINT) AS sample_size,
       DATE '2024-12-02' AS window_from, DATE '2025-01-01' AS window_to
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
WHERE c.request_datetime IS NOT NULL AND c.pickup_datetime >= c.request_datetime
  AND CAST(c.pickup_datetime AS DATE) >= DATE '2024-12-02' AND CAST(c.pickup_datetime AS DATE) < DATE '2025-01-01'
  AND hour(c.pickup_datetime) = 8
GROUP BY z.Zone
ORDER BY p90 DESC NULLS LAST, pickup_zone ASC NULLS LAST
LIMIT 25
