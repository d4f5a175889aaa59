-- Top of every person's maternal chain, its distance, and whether it is a root.
WITH RECURSIVE walk(person_id, ancestor_id, distance) AS (
  SELECT person_id, mother_id, 1 FROM people WHERE mother_id IS NOT NULL
  UNION ALL
  SELECT w.person_id, p.mother_id, w.distance + 1
  FROM walk w JOIN people p ON p.person_id = w.ancestor_id
  WHERE p.mother_id IS NOT NULL AND w.distance <= 100),
ends AS (SELECT person_id, arg_max(ancestor_id, distance) AS top_id, max(distance) AS depth FROM walk GROUP BY person_id)
SELECT p.person_id, coalesce(e.top_id, p.person_id) AS top_id, CAST(coalesce(e.depth, 0) AS INT) AS depth,
       EXISTS (SELECT 1 FROM people r WHERE r.person_id = coalesce(e.top_id, p.person_id)) AS is_root
FROM people p LEFT JOIN ends e ON e.person_id = p.person_id
