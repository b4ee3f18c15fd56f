-- Top 20 pairs by all matches / requests over pickup dates 2024-10-03 to 2024-12-31, at least 500 requests.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       CAST(count(*) FILTER (WHERE c.shared_match_flag = 'Y') AS DOUBLE)
         / count(*) FILTER (WHERE c.shared_request_flag = 'Y') AS match_rate,
       CAST(count(*) FILTER (WHERE c.shared_request_flag = 'Y') AS BIGINT) AS total_requests
FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
           JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
WHERE CAST(c.pickup_datetime AS DATE) >= DATE '2024-10-03' AND CAST(c.pickup_datetime AS DATE) < DATE '2025-01-01'
GROUP BY ALL
HAVING count(*) FILTER (WHERE c.shared_request_flag = 'Y') >= 500
ORDER BY match_rate DESC NULLS LAST, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 20
