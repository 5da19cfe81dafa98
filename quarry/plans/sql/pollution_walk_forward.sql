WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly),
daily AS (SELECT station, CAST(ts AS DATE) AS day, avg(pollution) AS y FROM d GROUP BY 1, 2 HAVING count(pollution) > 0),
s AS (SELECT station, day, y, row_number() OVER (PARTITION BY station ORDER BY day) - 1 AS idx,
             lag(y) OVER (PARTITION BY station ORDER BY day) AS p FROM daily),
f AS (
  SELECT a.station, a.day, a.y AS actual, a.p AS baseline,
         regr_slope(b.y, b.p) AS slope, regr_intercept(b.y, b.p) AS icpt, var_pop(b.p) AS vp
  FROM s a JOIN s b ON a.station = b.station AND b.idx < a.idx AND b.p IS NOT NULL
  WHERE a.idx >= 30 GROUP BY a.station, a.day, a.y, a.p
)
SELECT station, day, actual,
       CASE WHEN vp IS NULL OR vp = 0 OR slope IS NULL THEN baseline ELSE icpt + slope * baseline END AS predicted,
       baseline
FROM f
