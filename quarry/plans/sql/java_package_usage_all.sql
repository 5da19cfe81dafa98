WITH n AS (
  SELECT file_path,
         regexp_replace(substr(substr(line, 7), 1, strpos(substr(line, 7), ';') - 1), '^\s+|\s+$', '', 'g') AS name
  FROM code_lines
  WHERE starts_with(line, 'import') AND strpos(substr(line, 7), ';') > 0
), p AS (
  SELECT file_path, name, string_split(name, '.') AS parts FROM n WHERE length(name) > 0
), e AS (
  SELECT file_path, unnest(list_append(
           list_filter(list_transform(range(1, len(parts)), lambda k: array_to_string(parts[1:k], '.')),
                       lambda x: length(x) > 0),
           name)) AS package
  FROM p
)
SELECT package, count(*) AS uses, count(DISTINCT file_path) AS files,
       CAST(length(package) - length(replace(package, '.', '')) + 1 AS INTEGER) AS depth
FROM e GROUP BY package
