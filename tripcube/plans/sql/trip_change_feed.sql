WITH versions AS (
  SELECT source_file, source_etag AS to_etag, lag(source_etag) OVER (PARTITION BY source_file ORDER BY max(published_at)) AS from_etag
  FROM trip_records GROUP BY source_file, source_etag
), counts AS (
  SELECT source_file, from_etag, to_etag, sum(if(source_etag = to_etag, 1, -1)) AS more,
    hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime,
    pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare,
    tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag,
    shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
  FROM versions JOIN trip_records USING (source_file)
  WHERE source_etag IN (from_etag, to_etag) AND from_etag IS NOT NULL GROUP BY ALL
)
SELECT source_file, from_etag, to_etag, if(more < 0, 'removed', 'added') AS change, abs(more)::bigint AS copies,
    hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime,
    pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare,
    tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag,
    shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
FROM counts WHERE more <> 0
