WITH v AS (SELECT path, body FROM workflow_docs WHERE json_valid(body)),
t AS (SELECT path, json_extract_string(body, '$.name') AS workflow,
             unnest(range(0, CAST(json_array_length(body, '$.tasks') AS BIGINT))) AS i, body FROM v),
x AS (SELECT path, workflow, CAST(i AS INTEGER) AS task_no, json_extract(body, '$.tasks[' || i || ']') AS tj FROM t)
SELECT path, workflow, task_no, json_extract_string(tj, '$.name') AS task, json_extract_string(tj, '$.type') AS type,
       CASE WHEN json_extract(tj, '$.args') IS NULL OR json_type(json_extract(tj, '$.args')) = 'NULL' THEN NULL
            ELSE CAST(json_extract_string(tj, '$.args[*]') AS VARCHAR[]) END AS args,
       CASE WHEN json_extract(tj, '$.args') IS NULL OR json_type(json_extract(tj, '$.args')) = 'NULL' THEN NULL
            ELSE CAST(json_array_length(tj, '$.args') AS INTEGER) END AS n_args,
       CAST(json_extract(tj, '$.retries') AS INTEGER) AS retries,
       coalesce(list_contains(CAST(json_extract_string(tj, '$.args[*]') AS VARCHAR[]), 'spark-submit'), false) AS has_marker
FROM x
