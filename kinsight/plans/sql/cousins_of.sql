-- People with the maternal grandmother of each asked person, but another mother.
WITH asked AS (SELECT id1 AS id FROM kin_questions UNION SELECT id2 FROM kin_questions),
g AS (SELECT c.person_id, c.mother_id, m.mother_id AS grandmother_id
      FROM people c JOIN people m ON m.person_id = c.mother_id WHERE m.mother_id IS NOT NULL)
SELECT a.person_id, b.person_id AS cousin_id, a.grandmother_id
FROM g a JOIN g b ON a.grandmother_id = b.grandmother_id AND a.mother_id <> b.mother_id
WHERE a.person_id IN (SELECT id FROM asked WHERE id IS NOT NULL)
