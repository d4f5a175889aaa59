-- People per generation under each root.
WITH RECURSIVE down(root_id, root_name, person_id, depth) AS (
  SELECT person_id, name, person_id, 0 FROM people WHERE mother_id IS NULL
  UNION ALL
  SELECT d.root_id, d.root_name, p.person_id, d.depth + 1
  FROM down d JOIN people p ON p.mother_id = d.person_id WHERE d.depth < 101)
SELECT root_id, CAST(depth AS INT) AS depth, count(*) AS n_people FROM down GROUP BY root_id, depth
