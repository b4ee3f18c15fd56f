-- Gross fare, driver pay and pay share per month and licensee.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT month, hvfhs_license_num,
       CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft'
            WHEN 'HV0004' THEN 'Via' ELSE hvfhs_license_num END AS company,
       sum(base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips) AS gross_fare,
       sum(driver_pay) AS driver_pay,
       100 * sum(driver_pay) / nullif(sum(base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips), 0) AS driver_pay_pct
FROM cur
GROUP BY month, hvfhs_license_num
ORDER BY month ASC NULLS LAST, hvfhs_license_num ASC NULLS LAST
