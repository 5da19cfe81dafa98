WITH l AS (
  SELECT * FROM quakes QUALIFY row_number() OVER (PARTITION BY event_code ORDER BY updated DESC) = 1
), m AS (
  SELECT status, depth, coalesce(TRY_CAST(regexp_replace(mag, '^\s+|\s+$', '', 'g') AS DOUBLE), 0) AS magnitude
  FROM l
)
SELECT CASE WHEN magnitude < 1 THEN 'lt1' WHEN magnitude < 3 THEN 'lt3' WHEN magnitude < 5 THEN 'lt5' ELSE 'ge5' END AS band,
       status, count(*) AS events, avg(depth) AS mean_depth
FROM m GROUP BY 1, 2
