SELECT trip_id, pickup_datetime, fare_amount + tolls_amount AS fare_amount,
       ['Sun', 'Mon', 'Tues', 'Wed', 'Thurs', 'Fri', 'Sat'][dayofweek(pickup_datetime) + 1] AS dayofweek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourofday,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       CAST(passenger_count AS DOUBLE) AS passengers
FROM taxi_trips
WHERE coalesce(trip_distance > 0, false) AND coalesce(fare_amount > 0, false)
  AND coalesce(fare_amount + tolls_amount >= 2.5, false)
  AND coalesce(pickup_longitude > -78 AND pickup_longitude < -70, false)
  AND coalesce(dropoff_longitude > -78 AND dropoff_longitude < -70, false)
  AND coalesce(pickup_latitude > 37 AND pickup_latitude < 45, false)
  AND coalesce(dropoff_latitude > 37 AND dropoff_latitude < 45, false)
  AND coalesce(passenger_count > 0, false)
  AND ('0x' || substr(md5(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f')), 1, 15))::BIGINT % 100000 = 2
