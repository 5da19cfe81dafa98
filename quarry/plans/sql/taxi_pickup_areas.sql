WITH bounds AS (SELECT CAST(round(40.6 + i / 100, 2) AS DOUBLE) AS lat, CAST(round(-74.1 + i / 100, 2) AS DOUBLE) AS lon FROM range(31) t(i)),
trips AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips WHERE trip_distance > 0 AND fare_amount > 0)
SELECT (SELECT count(*) FROM bounds WHERE lat <= pickup_latitude)::INT AS lat_bucket,
       (SELECT count(*) FROM bounds WHERE lon <= pickup_longitude)::INT AS lon_bucket,
       hour(pickup_datetime)::INT AS hour, count(*) AS trips, avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance
FROM trips GROUP BY 1, 2, 3
