WITH p AS (
  SELECT a.vec_id AS query_id, b.vec_id,
         list_dot_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[])
           / (sqrt(list_dot_product(a.embedding::DOUBLE[], a.embedding::DOUBLE[]))
              * sqrt(list_dot_product(b.embedding::DOUBLE[], b.embedding::DOUBLE[]))) AS sim
  FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id
  WHERE list_dot_product(a.embedding::DOUBLE[], a.embedding::DOUBLE[]) > 0
    AND list_dot_product(b.embedding::DOUBLE[], b.embedding::DOUBLE[]) > 0
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY sim DESC, vec_id) AS rank FROM p
) WHERE rank <= 5
