-- Top 10 borough pairs by change of mean monthly median rush-hour duration between halves of the months.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
m AS (
  SELECT c.month, pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
         quantile_cont(c.trip_time, 0.5) AS med, count(*) AS n
  FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
             JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
  WHERE c.trip_time IS NOT NULL AND isodow(c.pickup_datetime) <= 5 AND hour(c.pickup_datetime) IN (7, 8, 9, 16, 17, 18)
  GROUP BY ALL
),
months AS (SELECT list_sort(list(DISTINCT month)) AS a FROM m),
split AS (SELECT a[CAST(floor(len(a) / 2) AS BIGINT) + 1] AS s FROM months),
h AS (
  SELECT pickup_borough, dropoff_borough,
         avg(med) FILTER (WHERE month < s) AS med_1, avg(med) FILTER (WHERE month >= s) AS med_2,
         sum(n) FILTER (WHERE month < s) AS size_1, sum(n) FILTER (WHERE month >= s) AS size_2
  FROM m, split GROUP BY ALL
)
SELECT pickup_borough, dropoff_borough, med_1, med_2,
       abs((med_2 - med_1) / nullif(med_1, 0) * 100) AS pct_change,
       CAST(size_1 AS BIGINT) AS size_1, CAST(size_2 AS BIGINT) AS size_2
FROM h
WHERE size_1 >= 100 AND size_2 >= 100 AND pickup_borough <> 'N/A' AND dropoff_borough <> 'N/A'
ORDER BY pct_change DESC NULLS FIRST, pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST
LIMIT 10
