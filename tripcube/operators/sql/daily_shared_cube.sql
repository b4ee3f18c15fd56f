-- Requests, requested matches and all matches per file month, pickup date and zone-name pair.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.month, CAST(c.pickup_datetime AS DATE) AS pickup_date, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       CAST(count(*) FILTER (WHERE c.shared_request_flag = 'Y') AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE c.shared_request_flag = 'Y' AND c.shared_match_flag = 'Y') AS BIGINT) AS requested_matches,
       CAST(count(*) FILTER (WHERE c.shared_match_flag = 'Y') AS BIGINT) AS all_matches
FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
           JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
GROUP BY ALL
HAVING requests > 0 OR all_matches > 0
