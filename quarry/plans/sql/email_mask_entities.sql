WITH d AS (SELECT DISTINCT ON (email_id) * FROM emails)
SELECT email_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    lower(coalesce(body, '')), '<[^<>]+>', ' ', 'g'), '[0-9]+', 'number', 'g'),
    '(http|https)://[^\s]*', 'httpaddr', 'g'), '[^\s]+@[^\s]+', 'emailaddr', 'g'), '[$]+', 'dollar', 'g') AS masked
FROM d
