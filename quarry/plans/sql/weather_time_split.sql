WITH d AS (SELECT DISTINCT ON (station, ts) * FROM weather_hourly)
SELECT station, ts,
       CASE WHEN row_number() OVER (PARTITION BY station ORDER BY ts)
                 <= ceil(0.8 * count(*) OVER (PARTITION BY station)) THEN 'train' ELSE 'test' END AS split
FROM d
