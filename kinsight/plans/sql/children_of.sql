-- Children recorded for every asked id.
WITH asked AS (SELECT id1 AS person_id FROM kin_questions WHERE id1 IS NOT NULL
               UNION SELECT id2 FROM kin_questions WHERE id2 IS NOT NULL)
SELECT a.person_id, p.person_id AS child_id FROM asked a JOIN people p ON p.mother_id = a.person_id
