WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly)
SELECT station, ts,
       CASE WHEN count(*) OVER w = 12 AND count(pollution) OVER w = 12 THEN avg(pollution) OVER w END AS roll_mean,
       CASE WHEN count(*) OVER w = 12 AND count(pollution) OVER w = 12 THEN stddev_samp(pollution) OVER w END AS roll_std
FROM d WINDOW w AS (PARTITION BY station ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
