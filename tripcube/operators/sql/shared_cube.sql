-- Shared requests and matches among them per drop and directed zone-name pair.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.filename, c.month, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       CAST(count(*) AS BIGINT) AS shared_requests,
       CAST(count(*) FILTER (WHERE c.shared_match_flag = 'Y') AS BIGINT) AS shared_matches
FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
           JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
WHERE c.shared_request_flag = 'Y'
GROUP BY ALL
