-- Top 20 zone pairs by shared match rate over a 90-day month lookback, at least 500 requests.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
k AS (
  SELECT c.month, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, c.shared_match_flag = 'Y' AS matched
  FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
             JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
  WHERE c.shared_request_flag = 'Y'
),
b AS (
  SELECT strftime(CAST(strptime(max(month) || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 90 DAY, '%Y-%m') AS s,
         max(month) AS e
  FROM k
)
SELECT pickup_zone, dropoff_zone,
       CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS match_rate,
       CAST(count(*) AS BIGINT) AS total_requests
FROM k, b
WHERE k.month BETWEEN b.s AND b.e
GROUP BY pickup_zone, dropoff_zone
HAVING count(*) >= 500
ORDER BY match_rate DESC NULLS LAST, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 20
