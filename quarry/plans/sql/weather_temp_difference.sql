WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly),
l AS (SELECT station, ts, temp, temp - lag(temp) OVER w AS diff, row_number() OVER w AS i
      FROM d WINDOW w AS (PARTITION BY station ORDER BY ts))
SELECT station, ts, temp, diff FROM l WHERE i > 1
