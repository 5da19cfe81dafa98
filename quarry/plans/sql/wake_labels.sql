WITH s AS (SELECT clip_id, step, bool_or(keyword_end) AS k FROM wake_scores GROUP BY 1, 2)
SELECT clip_id, step,
       CAST(coalesce(max(CAST(k AS INTEGER)) OVER (PARTITION BY clip_id ORDER BY step
                     RANGE BETWEEN 50 PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS label
FROM s
