-- Trip natural keys delivered more than once, with rows and distinct versions.
WITH per_key AS (
    SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
           trip_distance, fare_amount, count(*) AS rows
    FROM green_trips
    GROUP BY ALL
),
versions AS (
    SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
           trip_distance, fare_amount, count(*) AS versions
    FROM (SELECT DISTINCT * FROM green_trips)
    GROUP BY ALL
)
SELECT p.*, v.versions
FROM per_key p JOIN versions v
  ON p.VendorID IS NOT DISTINCT FROM v.VendorID
 AND p.lpep_pickup_datetime IS NOT DISTINCT FROM v.lpep_pickup_datetime
 AND p.lpep_dropoff_datetime IS NOT DISTINCT FROM v.lpep_dropoff_datetime
 AND p.PULocationID IS NOT DISTINCT FROM v.PULocationID
 AND p.DOLocationID IS NOT DISTINCT FROM v.DOLocationID
 AND p.trip_distance IS NOT DISTINCT FROM v.trip_distance
 AND p.fare_amount IS NOT DISTINCT FROM v.fare_amount
WHERE p.rows > 1
