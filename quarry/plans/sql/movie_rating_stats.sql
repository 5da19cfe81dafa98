WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
       CASE WHEN count(*) >= 2 THEN stddev_samp(rating) END AS std_rating,
       count(DISTINCT user_id) AS users, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM d GROUP BY movie_id
