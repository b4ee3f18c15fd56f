-- Top 100 cells with at least 200 trips in the latest month complete by 2025-01-01.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
m AS (
  SELECT max(month) AS m FROM (SELECT DISTINCT nullif(regexp_extract(source_file, '\d{4}-\d{2}'), '') AS month FROM trip_records)
  WHERE CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH <= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT z.Zone AS pickup_zone, CAST(hour(c.pickup_datetime) AS INT) AS hour_of_day,
       CAST(isodow(c.pickup_datetime) AS INT) AS day_of_week,
       quantile_cont(c.base_passenger_fare / c.trip_miles, 0.5) AS median_dollars_per_mile,
       CAST(count(*) AS BIGINT) AS trip_count
FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID, m
WHERE c.base_passenger_fare IS NOT NULL AND c.trip_miles > 0 AND c.month = m.m
GROUP BY ALL
HAVING count(*) >= 200
ORDER BY median_dollars_per_mile DESC NULLS LAST, pickup_zone ASC NULLS LAST, hour_of_day, day_of_week
LIMIT 100
