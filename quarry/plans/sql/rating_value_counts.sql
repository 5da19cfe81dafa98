SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rating) AS INTEGER) AS rank
FROM ratings GROUP BY rating
