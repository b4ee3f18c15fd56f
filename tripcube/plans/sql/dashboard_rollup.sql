-- Figures per month, pickup borough and pickup zone, each from the group's own trips.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT CASE WHEN grouping(z.Borough) = 1 THEN 'month' WHEN grouping(z.Zone) = 1 THEN 'borough' ELSE 'zone' END AS level,
       c.month, z.Borough AS pickup_borough, z.Zone AS pickup_zone, CAST(count(*) AS BIGINT) AS trips,
       quantile_cont(CASE WHEN c.trip_miles > 0 THEN c.base_passenger_fare / c.trip_miles END, 0.5) AS median_dollars_per_mile,
       quantile_cont(CASE WHEN c.pickup_datetime >= c.request_datetime
                     THEN (epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6 END, 0.5) AS wait_p50,
       quantile_cont(CASE WHEN c.pickup_datetime >= c.request_datetime
                     THEN (epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6 END, 0.9) AS wait_p90,
       CAST(count(*) FILTER (c.shared_request_flag = 'Y') AS BIGINT) AS shared_requests,
       count(*) FILTER (c.shared_request_flag = 'Y' AND c.shared_match_flag = 'Y')
         / nullif(count(*) FILTER (c.shared_request_flag = 'Y'), 0) AS match_rate,
       100 * sum(c.driver_pay) / nullif(sum(c.base_passenger_fare + c.tolls + c.bcf + c.sales_tax
         + c.congestion_surcharge + c.airport_fee + c.tips), 0) AS driver_pay_pct
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
GROUP BY GROUPING SETS ((c.month), (c.month, z.Borough), (c.month, z.Borough, z.Zone))
