-- Row count and dirty-row counts per published drop version.
WITH z AS (SELECT DISTINCT LocationID FROM zone_lookup),
r AS (
  SELECT source_file, source_etag, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
  FROM (SELECT *, count(*) AS n FROM trip_records GROUP BY ALL) GROUP BY source_file, source_etag
)
SELECT t.source_file, t.source_etag, max(t.published_at) AS published_at, CAST(count(*) AS BIGINT) AS rows,
       any_value(r.repeated_rows) AS repeated_rows,
       CAST(count(*) FILTER (WHERE base_passenger_fare IS NULL) AS BIGINT) AS null_fare,
       CAST(count(*) FILTER (WHERE base_passenger_fare < 0) AS BIGINT) AS negative_fare,
       CAST(count(*) FILTER (WHERE trip_miles = 0) AS BIGINT) AS zero_miles,
       CAST(count(*) FILTER (WHERE request_datetime IS NULL) AS BIGINT) AS null_request,
       CAST(count(*) FILTER (WHERE request_datetime > pickup_datetime) AS BIGINT) AS request_after_pickup,
       CAST(count(*) FILTER (WHERE trip_time IS NULL) AS BIGINT) AS null_trip_time,
       CAST(count(*) FILTER (WHERE airport_fee IS NULL) AS BIGINT) AS null_airport_fee,
       CAST(count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM z)) AS BIGINT) AS unknown_pickup,
       CAST(count(*) FILTER (WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM z)) AS BIGINT) AS unknown_dropoff,
       CAST(count(*) FILTER (WHERE pickup_datetime IS NULL
            OR strftime(pickup_datetime, '%Y-%m') IS DISTINCT FROM nullif(regexp_extract(t.source_file, '\d{4}-\d{2}'), '')) AS BIGINT) AS stray_pickup
FROM trip_records t JOIN r ON r.source_file = t.source_file AND r.source_etag = t.source_etag
GROUP BY t.source_file, t.source_etag
