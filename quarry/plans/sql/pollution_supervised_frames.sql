WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly),
f AS (SELECT * REPLACE (coalesce(pollution, 0) AS pollution),
             row_number() OVER (PARTITION BY station ORDER BY ts) AS i FROM d),
r AS (SELECT * FROM f WHERE i > 24),
dirs AS (SELECT wnd_dir, CAST(row_number() OVER (ORDER BY wnd_dir COLLATE "C") - 1 AS DOUBLE) AS code
         FROM (SELECT DISTINCT wnd_dir FROM r)),
c AS (SELECT r.station, r.ts, r.pollution, r.dew, r.temp, r.press, dirs.code AS wd, r.wnd_spd, r.snow, r.rain
      FROM r JOIN dirs USING (wnd_dir)),
m AS (SELECT min(pollution) a1, max(pollution) b1, min(dew) a2, max(dew) b2, min(temp) a3, max(temp) b3,
             min(press) a4, max(press) b4, min(wd) a5, max(wd) b5, min(wnd_spd) a6, max(wnd_spd) b6,
             min(snow) a7, max(snow) b7, min(rain) a8, max(rain) b8 FROM c),
s AS (SELECT station, ts, [
        CASE WHEN b1 = a1 THEN 0.0 ELSE (pollution - a1) / (b1 - a1) END,
        CASE WHEN b2 = a2 THEN 0.0 ELSE (dew - a2) / (b2 - a2) END,
        CASE WHEN b3 = a3 THEN 0.0 ELSE (temp - a3) / (b3 - a3) END,
        CASE WHEN b4 = a4 THEN 0.0 ELSE (press - a4) / (b4 - a4) END,
        CASE WHEN b5 = a5 THEN 0.0 ELSE (wd - a5) / (b5 - a5) END,
        CASE WHEN b6 = a6 THEN 0.0 ELSE (wnd_spd - a6) / (b6 - a6) END,
        CASE WHEN b7 = a7 THEN 0.0 ELSE (snow - a7) / (b7 - a7) END,
        CASE WHEN b8 = a8 THEN 0.0 ELSE (rain - a8) / (b8 - a8) END] AS v
      FROM c, m),
l AS (SELECT station, ts, lag(v) OVER (PARTITION BY station ORDER BY ts) AS x, v[1] AS y FROM s)
SELECT station, ts, x, y FROM l WHERE x IS NOT NULL
