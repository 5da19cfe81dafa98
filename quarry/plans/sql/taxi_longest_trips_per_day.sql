WITH d AS (
  SELECT DISTINCT ON (trip_id) trip_id, pickup_datetime, trip_distance, fare_amount FROM taxi_trips
), r AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
         row_number() OVER (PARTITION BY CAST(pickup_datetime AS DATE)
                            ORDER BY trip_distance DESC NULLS LAST, trip_id) AS rank,
         trip_id, trip_distance, fare_amount
  FROM d
)
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, trip_id, trip_distance, fare_amount FROM r WHERE rank <= 3
