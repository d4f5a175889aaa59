-- Recorded mother of every asked id and whether the id has a row.
WITH asked AS (SELECT id1 AS person_id FROM kin_questions WHERE id1 IS NOT NULL
               UNION SELECT id2 FROM kin_questions WHERE id2 IS NOT NULL)
SELECT a.person_id, p.mother_id, p.person_id IS NOT NULL AS registered
FROM asked a LEFT JOIN people p ON p.person_id = a.person_id
