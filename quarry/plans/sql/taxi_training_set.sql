WITH v AS (
  SELECT trip_id,
         ('0x' || substr(md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f')), 1, 15))::BIGINT % 4 AS b,
         fare_amount + tolls_amount AS fare_amount,
         ['Sun', 'Mon', 'Tues', 'Wed', 'Thurs', 'Fri', 'Sat'][dayofweek(pickup_datetime) + 1] AS dayofweek,
         CAST(hour(pickup_datetime) AS INTEGER) AS hourofday,
         pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
         dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
         CAST(passenger_count AS DOUBLE) AS passengers,
         pickup_latitude - dropoff_latitude AS latdiff, pickup_longitude - dropoff_longitude AS londiff
  FROM taxi_trips
  WHERE coalesce(trip_distance > 0, false) AND coalesce(fare_amount > 0, false)
    AND coalesce(fare_amount + tolls_amount >= 2.5, false)
    AND coalesce(pickup_longitude > -78 AND pickup_longitude < -70, false)
    AND coalesce(dropoff_longitude > -78 AND dropoff_longitude < -70, false)
    AND coalesce(pickup_latitude > 37 AND pickup_latitude < 45, false)
    AND coalesce(dropoff_latitude > 37 AND dropoff_latitude < 45, false)
    AND coalesce(passenger_count > 0, false)
), s AS (
  SELECT *, CASE WHEN b < 2 THEN 'train' WHEN b = 2 THEN 'valid' ELSE 'test' END AS split FROM v
), m AS (
  SELECT min(pickuplon) a1, max(pickuplon) b1, min(pickuplat) a2, max(pickuplat) b2,
         min(dropofflon) a3, max(dropofflon) b3, min(dropofflat) a4, max(dropofflat) b4,
         min(latdiff) a5, max(latdiff) b5, min(londiff) a6, max(londiff) b6
  FROM s WHERE split = 'train'
), days AS (
  SELECT dayofweek, CAST(row_number() OVER (ORDER BY count(*) DESC, dayofweek) - 1 AS INTEGER) AS day_id
  FROM s WHERE split = 'train' GROUP BY dayofweek
)
SELECT trip_id, split, fare_amount, coalesce(days.day_id, -1) AS day_id, hourofday,
       CASE WHEN b1 = a1 THEN 0.0 ELSE (pickuplon - a1) / (b1 - a1) END AS pickuplon,
       CASE WHEN b2 = a2 THEN 0.0 ELSE (pickuplat - a2) / (b2 - a2) END AS pickuplat,
       CASE WHEN b3 = a3 THEN 0.0 ELSE (dropofflon - a3) / (b3 - a3) END AS dropofflon,
       CASE WHEN b4 = a4 THEN 0.0 ELSE (dropofflat - a4) / (b4 - a4) END AS dropofflat,
       passengers,
       CASE WHEN b5 = a5 THEN 0.0 ELSE (latdiff - a5) / (b5 - a5) END AS latdiff,
       CASE WHEN b6 = a6 THEN 0.0 ELSE (londiff - a6) / (b6 - a6) END AS londiff,
       sqrt(latdiff * latdiff + londiff * londiff) AS euclidean
FROM s CROSS JOIN m LEFT JOIN days USING (dayofweek)
