WITH v AS (
  SELECT person_id AS id, name, role FROM people
  UNION ALL
  SELECT id, 'John Doe', 'Missing' FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
  WHERE id NOT IN (SELECT person_id FROM people)
)
SELECT f.src, f.dst, f.relation, f.weight, s.name AS src_name, s.role AS src_role, d.name AS dst_name,
       d.role AS dst_role, s.name || ' is the ' || f.relation || ' of ' || d.name AS fact
FROM follows f LEFT JOIN v s ON s.id = f.src LEFT JOIN v d ON d.id = f.dst
