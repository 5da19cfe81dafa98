WITH c AS (SELECT dst AS id, count(DISTINCT src) AS followers FROM follows WHERE src <> dst GROUP BY dst),
v AS (
  SELECT person_id AS id, name FROM people
  UNION ALL
  SELECT id, 'John Doe' FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
  WHERE id NOT IN (SELECT person_id FROM people)
)
SELECT CAST(row_number() OVER (ORDER BY followers DESC, c.id) AS INTEGER) AS rank, c.id, v.name, followers
FROM c LEFT JOIN v USING (id) ORDER BY followers DESC, c.id LIMIT 10
