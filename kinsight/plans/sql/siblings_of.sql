-- Other people with the same mother as each asked person.
WITH asked AS (SELECT id1 AS id FROM kin_questions UNION SELECT id2 FROM kin_questions)
SELECT p.person_id, s.person_id AS sibling_id, p.mother_id
FROM people p JOIN people s ON s.mother_id = p.mother_id AND s.person_id <> p.person_id
WHERE p.person_id IN (SELECT id FROM asked WHERE id IS NOT NULL)
