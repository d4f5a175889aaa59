-- People whose mother is missing, who are in a loop, or whose chain is too long.
WITH RECURSIVE walk(person_id, ancestor_id, distance) AS (
  SELECT person_id, mother_id, 1 FROM people WHERE mother_id IS NOT NULL
  UNION ALL
  SELECT w.person_id, p.mother_id, w.distance + 1
  FROM walk w JOIN people p ON p.person_id = w.ancestor_id
  WHERE p.mother_id IS NOT NULL AND w.distance <= 100)
SELECT p.person_id, 'dangling_mother' AS problem FROM people p
WHERE p.mother_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people m WHERE m.person_id = p.mother_id)
UNION ALL
SELECT DISTINCT person_id, 'in_loop' FROM walk WHERE ancestor_id = person_id
UNION ALL
SELECT DISTINCT person_id, 'too_deep' FROM walk WHERE distance > 100
  AND person_id NOT IN (SELECT person_id FROM walk WHERE ancestor_id = person_id)
