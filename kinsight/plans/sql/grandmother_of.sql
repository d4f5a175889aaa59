-- Mother and maternal grandmother of every asked id.
WITH asked AS (SELECT id1 AS person_id FROM kin_questions WHERE id1 IS NOT NULL
               UNION SELECT id2 FROM kin_questions WHERE id2 IS NOT NULL)
SELECT a.person_id, p.mother_id, m.mother_id AS grandmother_id
FROM asked a LEFT JOIN people p ON p.person_id = a.person_id LEFT JOIN people m ON m.person_id = p.mother_id
