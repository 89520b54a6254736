-- One row per pickup hour observed among clean trips.
WITH months AS (
    SELECT min(regexp_extract(source_file, '(\d{4}-\d{2})', 1)) AS lo,
           max(regexp_extract(source_file, '(\d{4}-\d{2})', 1)) AS hi
    FROM green_trips
    WHERE regexp_extract(source_file, '(\d{4}-\d{2})', 1) <> ''
),
win AS (
    SELECT CAST(lo || '-01' AS TIMESTAMP) AS s,
           CAST(CAST(hi || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) AS e
    FROM months
),
tagged AS (
    SELECT t.*,
           coalesce(t.lpep_pickup_datetime < w.s OR t.lpep_pickup_datetime >= w.e
                    OR t.lpep_dropoff_datetime < t.lpep_pickup_datetime
                    OR t.trip_distance > 100000, false) AS excluded,
           date_diff('second', t.lpep_pickup_datetime, t.lpep_dropoff_datetime) AS secs
    FROM green_trips t, win w
),
fact AS (
    SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count,
           round(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS trip_distance,
           round(CAST(CAST(secs / 60.0 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS trip_duration_min,
           round(CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS fare_amount,
           round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS total_amount,
           source_file
    FROM tagged
    WHERE NOT excluded AND lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
      AND secs BETWEEN 60 AND 86400
),
hours AS (SELECT DISTINCT date_trunc('hour', lpep_pickup_datetime) AS h FROM tagged
          WHERE NOT excluded AND lpep_pickup_datetime IS NOT NULL)
SELECT CAST(strftime(h, '%Y%m%d%H') AS INTEGER) AS date_hour_key, CAST(h AS DATE) AS full_date,
       hour(h) AS pickup_hour, year(h) AS year, month(h) AS month, day(h) AS day,
       dayname(h) AS day_of_week, dayofweek(h) IN (0, 6) AS is_weekend
FROM hours
