WITH RECURSIVE v AS (
  SELECT person_id AS id FROM people UNION SELECT src FROM follows UNION SELECT dst FROM follows
), e AS (
  SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows
), walk(id, reach) AS (
  SELECT id, id FROM v
  UNION
  SELECT walk.id, e.b FROM walk JOIN e ON e.a = walk.reach
)
SELECT id, min(reach) AS component FROM walk GROUP BY id
