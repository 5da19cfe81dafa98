SELECT lower(trim(label)) AS label, count(*) AS recordings, count(DISTINCT speaker) AS speakers,
       count(*) FILTER (coalesce(len(samples), 0) = 0) AS empty,
       sum(s) AS total_seconds, avg(s) AS mean_seconds, min(s) AS min_seconds, max(s) AS max_seconds
FROM (SELECT *, CASE WHEN rate > 0 THEN coalesce(len(samples), 0) / rate END AS s FROM recordings) GROUP BY 1
