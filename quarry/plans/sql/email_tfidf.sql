WITH d AS (SELECT DISTINCT ON (email_id) email_id, lower(body) AS t FROM emails),
n AS (SELECT count(*) AS n FROM d),
terms AS (SELECT email_id, unnest(regexp_extract_all(t, '[\p{L}\p{Nd}_]{2,}')) AS term FROM d),
tf AS (SELECT email_id, term, count(*) AS tf FROM terms GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT email_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM tf JOIN df USING (term), n)
SELECT email_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY email_id)) AS weight FROM w
