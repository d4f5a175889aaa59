-- People of the deepest generation per root name.
WITH RECURSIVE down(root_id, root_name, person_id, depth) AS (
  SELECT person_id, name, person_id, 0 FROM people WHERE mother_id IS NULL
  UNION ALL
  SELECT d.root_id, d.root_name, p.person_id, d.depth + 1
  FROM down d JOIN people p ON p.mother_id = d.person_id WHERE d.depth < 101)
SELECT root_name, count(*) AS n_deepest FROM down WHERE depth = (SELECT max(depth) FROM down) GROUP BY root_name
