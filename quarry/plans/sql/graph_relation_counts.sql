WITH v AS (
  SELECT person_id AS id, role FROM people
  UNION ALL
  SELECT id, 'Missing' FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
  WHERE id NOT IN (SELECT person_id FROM people)
)
SELECT f.relation, s.role AS src_role, d.role AS dst_role, count(*) AS edges,
       count(DISTINCT (f.src, f.dst)) AS distinct_pairs, avg(f.weight) AS mean_weight
FROM follows f LEFT JOIN v s ON s.id = f.src LEFT JOIN v d ON d.id = f.dst
GROUP BY 1, 2, 3
