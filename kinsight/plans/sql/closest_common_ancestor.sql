-- First id on the line of id1 that is also on the line of id2, and its distance from each.
WITH RECURSIVE q AS (SELECT DISTINCT question_id, id1, id2 FROM kin_questions),
line(person_id, at_id, distance) AS (
  SELECT id, id, 0 FROM (SELECT id1 AS id FROM q UNION SELECT id2 FROM q) WHERE id IS NOT NULL
  UNION ALL
  SELECT l.person_id, p.mother_id, l.distance + 1
  FROM line l JOIN people p ON p.person_id = l.at_id
  WHERE p.mother_id IS NOT NULL AND l.distance <= 100),
met AS (
  SELECT question_id, a.at_id AS common_id, a.distance AS distance1, b.distance AS distance2
  FROM q JOIN line a ON a.person_id = q.id1 JOIN line b ON b.person_id = q.id2 AND b.at_id = a.at_id
  QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY a.distance) = 1)
SELECT q.question_id, id1, id2, common_id, distance1, distance2 FROM q LEFT JOIN met USING (question_id)
