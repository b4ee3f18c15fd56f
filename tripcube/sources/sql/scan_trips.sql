-- Every row of each file's current version, tagged with file name and month.
WITH cur AS (
  SELECT t.*, t.source_file AS filename,
         nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp
)
SELECT filename, month, hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime,
       on_scene_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, trip_time,
       base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
       shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
FROM cur
