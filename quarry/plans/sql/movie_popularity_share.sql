WITH m AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT movie_id, n, row_number() OVER (ORDER BY n DESC, movie_id) AS position,
       sum(n) OVER (ORDER BY n DESC, movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / (SELECT count(*) FROM ratings) AS cum_share
FROM m
