-- Root with the most descendants; ties to the smallest root id.
WITH RECURSIVE down(root_id, root_name, person_id, depth) AS (
  SELECT person_id, name, person_id, 0 FROM people WHERE mother_id IS NULL
  UNION ALL
  SELECT d.root_id, d.root_name, p.person_id, d.depth + 1
  FROM down d JOIN people p ON p.mother_id = d.person_id WHERE d.depth < 101)
SELECT root_id, root_name, count(*) - 1 AS n_descendants FROM down GROUP BY root_id, root_name
ORDER BY n_descendants DESC, root_id ASC LIMIT 1
