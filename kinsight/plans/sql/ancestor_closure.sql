-- Every person with every maternal ancestor and the distance.
WITH RECURSIVE walk(person_id, ancestor_id, distance) AS (
  SELECT person_id, mother_id, 1 FROM people WHERE mother_id IS NOT NULL
  UNION ALL
  SELECT w.person_id, p.mother_id, w.distance + 1
  FROM walk w JOIN people p ON p.person_id = w.ancestor_id
  WHERE p.mother_id IS NOT NULL AND w.distance <= 100)
SELECT person_id, ancestor_id, CAST(distance AS INT) AS distance FROM walk
