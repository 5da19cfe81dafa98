WITH d AS (SELECT DISTINCT ON (conv_id, turn) * FROM conversations),
h AS (SELECT conv_id, turn, role, text,
             coalesce(list(role || ': ' || text) OVER (PARTITION BY conv_id ORDER BY turn
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS hist
      FROM d)
SELECT conv_id, turn, array_to_string(list_append(list_filter(hist, lambda x: x IS NOT NULL), 'assistant:'), chr(10)) AS prompt,
       text AS target
FROM h WHERE lower(trim(role)) = 'assistant'
