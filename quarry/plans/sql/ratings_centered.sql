WITH p AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM ratings GROUP BY 1, 2)
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean,
       rating - avg(rating) OVER (PARTITION BY movie_id) AS centered
FROM p
