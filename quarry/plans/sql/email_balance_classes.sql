WITH d AS (SELECT DISTINCT ON (email_id) email_id, lower(trim(label)) AS label FROM emails),
l AS (SELECT * FROM d WHERE label IN ('spam', 'ham')),
m AS (SELECT min(n) AS m FROM (SELECT label, count(*) AS n FROM l GROUP BY label) HAVING count(*) = 2),
r AS (SELECT email_id, label,
             row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5(CAST(email_id AS VARCHAR)), 1, 15))::BIGINT, email_id) AS pos
      FROM l)
SELECT email_id, label FROM r, m WHERE pos <= m.m
