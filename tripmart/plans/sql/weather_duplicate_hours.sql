-- Weather point-hours reported more than once, with fetches and differing value sets.
WITH readings AS (
    SELECT p.fetch_id, p.latitude, p.longitude,
           TRY_CAST(u.t AS TIMESTAMP) AS observation_time,
           p.hourly.temperature_2m[u.i] AS temperature_2m, p.hourly.precipitation[u.i] AS precipitation,
           p.hourly.rain[u.i] AS rain, p.hourly.snowfall[u.i] AS snowfall,
           p.hourly.weather_code[u.i] AS weather_code, p.hourly.wind_speed_10m[u.i] AS wind_speed_10m
    FROM weather_payloads p,
         LATERAL (SELECT unnest(p.hourly.time) AS t, generate_subscripts(p.hourly.time, 1) AS i) u
)
SELECT latitude, longitude, observation_time, count(*) AS readings, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT (temperature_2m, precipitation, rain, snowfall, weather_code, wind_speed_10m)) AS variants
FROM readings
WHERE observation_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
