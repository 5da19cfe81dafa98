WITH d AS (SELECT DISTINCT ON (email_id) email_id, lower(trim(label)) AS label FROM emails),
l AS (SELECT * FROM d WHERE label IN ('spam', 'ham')),
r AS (SELECT email_id, label,
             row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5(CAST(email_id AS VARCHAR)), 1, 15))::BIGINT, email_id) AS pos,
             count(*) OVER (PARTITION BY label) AS n FROM l)
SELECT email_id, label, CASE WHEN pos <= ceil(0.8 * n) THEN 'train' ELSE 'test' END AS split,
       CAST((pos - 1) % 10 AS INTEGER) AS fold
FROM r
