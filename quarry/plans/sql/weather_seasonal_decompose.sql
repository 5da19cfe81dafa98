WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly),
i AS (SELECT station, ts, temp, row_number() OVER (PARTITION BY station ORDER BY ts) - 1 AS idx,
             count(*) OVER (PARTITION BY station) AS n FROM d),
t AS (
  SELECT i.*, CASE WHEN idx >= 12 AND idx <= n - 13 THEN
           (sum(temp) OVER (PARTITION BY station ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
            - 0.5 * (lag(temp, 12) OVER (PARTITION BY station ORDER BY ts) + lead(temp, 12) OVER (PARTITION BY station ORDER BY ts))) / 24
         END AS trend
  FROM i
), p AS (SELECT station, idx % 24 AS ph, avg(temp - trend) AS pm FROM t GROUP BY station, idx % 24),
s AS (SELECT station, ph, pm - avg(pm) OVER (PARTITION BY station) AS seasonal FROM p)
SELECT t.station, t.ts, t.temp, t.trend, s.seasonal, t.temp - t.trend - s.seasonal AS resid
FROM t JOIN s ON s.station = t.station AND s.ph = t.idx % 24
