-- Root-to-person paths of the deepest generation under any root.
WITH RECURSIVE down(root_id, root_name, person_id, depth, path) AS (
  SELECT person_id, name, person_id, 0, [person_id] FROM people WHERE mother_id IS NULL
  UNION ALL
  SELECT d.root_id, d.root_name, p.person_id, d.depth + 1, list_append(d.path, p.person_id)
  FROM down d JOIN people p ON p.mother_id = d.person_id WHERE d.depth < 101)
SELECT root_id, root_name, person_id, CAST(depth AS INT) AS depth, path FROM down
WHERE depth = (SELECT max(depth) FROM down)
