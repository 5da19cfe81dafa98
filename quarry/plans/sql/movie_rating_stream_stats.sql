WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM d GROUP BY movie_id
