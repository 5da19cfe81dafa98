WITH long AS (
  UNPIVOT (SELECT pickup_longitude::DOUBLE AS pickup_longitude, pickup_latitude::DOUBLE AS pickup_latitude,
                  dropoff_longitude::DOUBLE AS dropoff_longitude, dropoff_latitude::DOUBLE AS dropoff_latitude,
                  passenger_count::DOUBLE AS passenger_count, trip_distance::DOUBLE AS trip_distance,
                  fare_amount::DOUBLE AS fare_amount, tolls_amount::DOUBLE AS tolls_amount
           FROM taxi_trips)
  ON COLUMNS(*) INTO NAME "column" VALUE value
)
SELECT "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long WHERE value IS NOT NULL
GROUP BY "column"
