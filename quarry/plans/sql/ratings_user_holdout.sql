WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating)
                 <= ceil(0.8 * count(*) OVER (PARTITION BY user_id)) THEN 'train' ELSE 'test' END AS split
FROM d
