WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly),
l AS (SELECT station, ts, list(temp) OVER (PARTITION BY station ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS "window",
             temp AS target, row_number() OVER (PARTITION BY station ORDER BY ts) AS i FROM d)
SELECT station, ts, "window", target FROM l WHERE i > 20
