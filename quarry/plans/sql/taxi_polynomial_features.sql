WITH d AS (
  SELECT DISTINCT trip_id, pickup_longitude - dropoff_longitude AS a, pickup_latitude - dropoff_latitude AS b
  FROM taxi_trips
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
)
SELECT trip_id,
       list_transform(
         [[0, 0], [1, 0], [0, 1], [2, 0], [1, 1], [0, 2], [3, 0], [2, 1], [1, 2], [0, 3], [4, 0], [3, 1], [2, 2], [1, 3], [0, 4], [5, 0], [4, 1], [3, 2], [2, 3], [1, 4], [0, 5], [6, 0], [5, 1], [4, 2], [3, 3], [2, 4], [1, 5], [0, 6]],
         lambda e: pow(a, e[1]) * pow(b, e[2])) AS features
FROM d
