WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly),
l AS (
  SELECT station, ts, pollution,
         lag(pollution, 1) OVER w AS lag1, lag(pollution, 2) OVER w AS lag2, lag(pollution, 3) OVER w AS lag3,
         row_number() OVER w AS i
  FROM d WINDOW w AS (PARTITION BY station ORDER BY ts)
)
SELECT station, ts, pollution, lag1, lag2, lag3 FROM l WHERE i > 3
