SELECT CAST(weekday AS INTEGER) AS weekday, passengers,
       grouping(weekday) = 1 AS is_total_weekday,
       grouping(passengers) = 1 AS is_total_passengers,
       count(*) AS trips
FROM (SELECT dayofweek(pickup_datetime) + 1 AS weekday, passenger_count AS passengers FROM taxi_trips)
GROUP BY CUBE (weekday, passengers)
