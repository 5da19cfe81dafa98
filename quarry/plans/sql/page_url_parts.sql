SELECT page_id,
       CASE WHEN regexp_matches(url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)') THEN lower(regexp_extract(url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)', 1)) END AS protocol,
       CASE WHEN regexp_matches(url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)') THEN lower(regexp_extract(url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)', 2)) END AS host,
       CASE WHEN regexp_matches(url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)') THEN
         list_filter(string_split(regexp_extract(url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)', 3), '/'), lambda s: length(s) > 0) END AS segments
FROM pages
