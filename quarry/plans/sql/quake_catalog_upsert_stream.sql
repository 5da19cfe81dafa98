WITH d AS (SELECT DISTINCT * FROM quakes),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY event_code ORDER BY updated DESC) = 1),
v AS (SELECT event_code, count(DISTINCT updated) AS versions FROM d GROUP BY event_code)
SELECT event_code, time, latitude, longitude, depth, mag,
       TRY_CAST(regexp_replace(mag, '^\s+|\s+$', '', 'g') AS DOUBLE) AS magnitude, mag_type, place, status, updated,
       versions
FROM l JOIN v USING (event_code)
