-- Asked ids and the ids where their lines meet, each with the next such id above it.
WITH RECURSIVE asked AS (
  SELECT id1 AS id FROM kin_questions WHERE id1 IS NOT NULL UNION SELECT id2 FROM kin_questions WHERE id2 IS NOT NULL),
line(person_id, at_id, distance) AS (
  SELECT id, id, 0 FROM asked
  UNION ALL
  SELECT l.person_id, p.mother_id, l.distance + 1
  FROM line l JOIN people p ON p.person_id = l.at_id
  WHERE p.mother_id IS NOT NULL AND l.distance <= 100),
steps AS (
  SELECT DISTINCT a.at_id AS child_id, b.at_id AS mother_id
  FROM line a JOIN line b ON b.person_id = a.person_id AND b.distance = a.distance + 1),
kept AS (
  SELECT id FROM asked UNION SELECT mother_id FROM steps GROUP BY mother_id HAVING count(*) > 1),
up(person_id, at_id, distance) AS (
  SELECT id, id, 0 FROM kept
  UNION ALL
  SELECT u.person_id, s.mother_id, u.distance + 1
  FROM up u JOIN steps s ON s.child_id = u.at_id
  WHERE u.distance = 0 OR u.at_id NOT IN (SELECT id FROM kept))
SELECT k.id AS person_id, k.id IN (SELECT id FROM asked) AS is_asked, u.at_id AS above_id, u.distance AS generations
FROM kept k LEFT JOIN up u ON u.person_id = k.id AND u.distance > 0 AND u.at_id IN (SELECT id FROM kept)
