-- Gross fare and driver pay per drop and licensee over every row.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT c.filename, c.month, c.hvfhs_license_num,
       sum(c.base_passenger_fare + c.tolls + c.bcf + c.sales_tax + c.congestion_surcharge + c.airport_fee + c.tips) AS total_gross_fare,
       sum(c.driver_pay) AS total_driver_pay
FROM cur c
GROUP BY ALL
