WITH t AS (
  SELECT
    coalesce(trip_distance > 0, false) AS distance,
    coalesce(fare_amount > 0, false) AS fare_positive,
    coalesce(fare_amount + tolls_amount >= 2.5, false) AS fare_min,
    coalesce(pickup_longitude > -78 AND pickup_longitude < -70, false) AS pickup_lon,
    coalesce(dropoff_longitude > -78 AND dropoff_longitude < -70, false) AS dropoff_lon,
    coalesce(pickup_latitude > 37 AND pickup_latitude < 45, false) AS pickup_lat,
    coalesce(dropoff_latitude > 37 AND dropoff_latitude < 45, false) AS dropoff_lat,
    coalesce(passenger_count > 0, false) AS passengers
  FROM taxi_trips
), u AS (
  SELECT *, distance AND fare_positive AND fare_min AND pickup_lon AND dropoff_lon AND pickup_lat
            AND dropoff_lat AND passengers AS "all"
  FROM t
)
SELECT rule, failed, (SELECT count(*) FROM taxi_trips) AS total
FROM (
  SELECT 'distance' AS rule, count(*) FILTER (WHERE NOT distance) AS failed FROM u
  UNION ALL SELECT 'fare_positive', count(*) FILTER (WHERE NOT fare_positive) FROM u
  UNION ALL SELECT 'fare_min', count(*) FILTER (WHERE NOT fare_min) FROM u
  UNION ALL SELECT 'pickup_lon', count(*) FILTER (WHERE NOT pickup_lon) FROM u
  UNION ALL SELECT 'dropoff_lon', count(*) FILTER (WHERE NOT dropoff_lon) FROM u
  UNION ALL SELECT 'pickup_lat', count(*) FILTER (WHERE NOT pickup_lat) FROM u
  UNION ALL SELECT 'dropoff_lat', count(*) FILTER (WHERE NOT dropoff_lat) FROM u
  UNION ALL SELECT 'passengers', count(*) FILTER (WHERE NOT passengers) FROM u
  UNION ALL SELECT 'all', count(*) FILTER (WHERE NOT "all") FROM u
)
