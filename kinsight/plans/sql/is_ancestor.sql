-- Is id1 on the maternal chain of id2 (the chain's dangling end included)?
WITH RECURSIVE walk(person_id, ancestor_id, distance) AS (
  SELECT person_id, mother_id, 1 FROM people WHERE mother_id IS NOT NULL
  UNION ALL
  SELECT w.person_id, p.mother_id, w.distance + 1
  FROM walk w JOIN people p ON p.person_id = w.ancestor_id
  WHERE p.mother_id IS NOT NULL AND w.distance <= 100),
q AS (SELECT DISTINCT question_id, id1, id2 FROM kin_questions)
SELECT question_id, id1, id2,
       EXISTS (SELECT 1 FROM walk w WHERE w.person_id = q.id2 AND w.ancestor_id = q.id1) AS is_ancestor
FROM q
