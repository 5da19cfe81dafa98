WITH p AS (
  SELECT a.vec_id AS q, b.vec_id AS c, b.label AS nlabel,
         sqrt(list_sum(list_transform(list_zip(a.embedding::DOUBLE[], b.embedding::DOUBLE[]),
                                      lambda t: (t[1] - t[2]) * (t[1] - t[2])))) AS dist
  FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id
  WHERE a.embedding IS NOT NULL AND b.embedding IS NOT NULL
), nn AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY q ORDER BY dist, c) <= 5
), v AS (
  SELECT q, nlabel, count(*) AS votes FROM nn WHERE nlabel IS NOT NULL GROUP BY q, nlabel
), best AS (
  SELECT q, nlabel AS predicted FROM v QUALIFY row_number() OVER (PARTITION BY q ORDER BY votes DESC, nlabel) = 1
)
SELECT e.vec_id, e.label, CAST(best.predicted AS INTEGER) AS predicted, best.predicted = e.label AS correct
FROM embeddings e LEFT JOIN best ON best.q = e.vec_id
