WITH w AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '\s+'), lambda x: length(x) > 0) AS w FROM documents),
b AS (SELECT doc_id, w, unnest(range(0, CAST(ceil(len(w) / 100) AS BIGINT))) AS block FROM w WHERE len(w) > 0)
SELECT doc_id, CAST(block AS INTEGER) AS block, CAST(len(w[block * 100 + 1: block * 100 + 100]) AS INTEGER) AS n_words,
       array_to_string(w[block * 100 + 1: block * 100 + 100], ' ') AS text
FROM b
