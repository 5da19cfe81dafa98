SELECT person_id AS id, name, role, age, false AS missing FROM people
UNION ALL
SELECT id, 'John Doe', 'Missing', CAST(NULL AS INTEGER), true
FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
WHERE id NOT IN (SELECT person_id FROM people)
