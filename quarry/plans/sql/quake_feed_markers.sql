WITH l AS (
  SELECT * FROM quakes QUALIFY row_number() OVER (PARTITION BY event_code ORDER BY updated DESC) = 1
), m AS (
  SELECT event_code, time, latitude, longitude,
         coalesce(TRY_CAST(regexp_replace(mag, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS magnitude
  FROM l
)
SELECT event_code, time, latitude, longitude, magnitude,
       CASE WHEN magnitude < 1 THEN 'bo' WHEN magnitude < 3 THEN 'go' WHEN magnitude < 5 THEN 'yo' ELSE 'ro' END AS color,
       magnitude * 2.5 AS marker_size,
       CAST(row_number() OVER (ORDER BY magnitude DESC, event_code) AS INTEGER) AS draw_order
FROM m WHERE magnitude > 0
