-- Current-version trips whose pickup month differs from the file's month.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
),
tot AS (SELECT filename, count(*) AS n FROM cur GROUP BY 1)
SELECT c.filename, c.month AS file_month, strftime(c.pickup_datetime, '%Y-%m') AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, count(*) / any_value(tot.n) AS share
FROM cur c JOIN tot ON tot.filename = c.filename
WHERE c.pickup_datetime IS NULL OR strftime(c.pickup_datetime, '%Y-%m') IS DISTINCT FROM c.month
GROUP BY c.filename, c.month, pickup_month
