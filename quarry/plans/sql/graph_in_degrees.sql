SELECT dst AS id, count(*) AS in_degree FROM follows GROUP BY dst
