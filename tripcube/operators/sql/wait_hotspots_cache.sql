-- Worst 25 zones by p90 wait at hour 8 over the files of a 30-day month lookback, with bounds.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
w AS (
  SELECT c.month, z.Zone AS pickup_zone, hour(c.pickup_datetime) AS h,
         (epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6 AS wait
  FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
  WHERE c.request_datetime IS NOT NULL AND c.pickup_datetime >= c.request_datetime
),
b AS (
  SELECT strftime(CAST(strptime(max(month) || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 30 DAY, '%Y-%m') AS start_month,
         max(month) AS end_month
  FROM w
)
SELECT w.pickup_zone, quantile_cont(w.wait, 0.5) AS p50, quantile_cont(w.wait, 0.9) AS p90,
       CAST(count(*) AS BIGINT) AS sample_size, any_value(b.start_month) AS start_month, any_value(b.end_month) AS end_month
FROM w, b
WHERE w.h = 8 AND w.month BETWEEN b.start_month AND b.end_month
GROUP BY w.pickup_zone
ORDER BY p90 DESC NULLS LAST, pickup_zone ASC NULLS LAST
LIMIT 25
