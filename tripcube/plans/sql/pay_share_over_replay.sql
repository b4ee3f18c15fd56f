-- Pay share per listing over the drop versions that listing shows.
WITH s AS (SELECT DISTINCT snapshot_id, object_key, etag FROM bucket_listings)
SELECT s.snapshot_id, nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month, t.hvfhs_license_num,
       sum(t.base_passenger_fare + t.tolls + t.bcf + t.sales_tax + t.congestion_surcharge + t.airport_fee + t.tips) AS gross_fare,
       sum(t.driver_pay) AS driver_pay,
       100 * sum(t.driver_pay) / nullif(sum(t.base_passenger_fare + t.tolls + t.bcf + t.sales_tax + t.congestion_surcharge + t.airport_fee + t.tips), 0) AS driver_pay_pct
FROM s JOIN trip_records t ON t.source_file = s.object_key AND t.source_etag = s.etag
GROUP BY ALL
