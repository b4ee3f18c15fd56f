-- True median rush-hour duration per half of 2024-09-01..2024-12-31 (split 2024-11-01), top 10 signed changes.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
r AS (
  SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, c.trip_time,
         CASE WHEN CAST(c.pickup_datetime AS DATE) < DATE '2024-11-01' THEN 1 ELSE 2 END AS half
  FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
             JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
  WHERE c.trip_time IS NOT NULL AND isodow(c.pickup_datetime) <= 5 AND hour(c.pickup_datetime) IN (7, 8, 9, 16, 17, 18)
    AND CAST(c.pickup_datetime AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'
),
h AS (
  SELECT pickup_borough, dropoff_borough,
         CAST(quantile_cont(trip_time, 0.5) FILTER (WHERE half = 1) AS DOUBLE) AS med_1,
         CAST(quantile_cont(trip_time, 0.5) FILTER (WHERE half = 2) AS DOUBLE) AS med_2,
         count(*) FILTER (WHERE half = 1) AS size_1, count(*) FILTER (WHERE half = 2) AS size_2
  FROM r GROUP BY ALL
)
SELECT pickup_borough, dropoff_borough, med_1, med_2,
       (med_2 - med_1) / nullif(med_1, 0) * 100 AS pct_change,
       CAST(size_1 AS BIGINT) AS size_1, CAST(size_2 AS BIGINT) AS size_2
FROM h WHERE size_1 > 0 AND size_2 > 0
ORDER BY abs(pct_change) DESC NULLS FIRST, pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST
LIMIT 10
