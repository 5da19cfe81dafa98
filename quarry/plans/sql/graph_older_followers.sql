SELECT f.dst AS id, count(*) AS count, avg(s.age) AS mean_age
FROM follows f JOIN people s ON s.person_id = f.src JOIN people d ON d.person_id = f.dst
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age
GROUP BY f.dst
