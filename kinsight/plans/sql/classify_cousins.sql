-- Cousin class of every distinct question, by the ordered rules on mothers and grandmothers.
WITH q AS (SELECT DISTINCT question_id, id1, id2, asked_at FROM kin_questions),
k AS (
  SELECT q.*, p1.mother_id AS m1, p2.mother_id AS m2, g1.mother_id AS g1, g2.mother_id AS g2
  FROM q LEFT JOIN people p1 ON p1.person_id = q.id1 LEFT JOIN people g1 ON g1.person_id = p1.mother_id
         LEFT JOIN people p2 ON p2.person_id = q.id2 LEFT JOIN people g2 ON g2.person_id = p2.mother_id),
c AS (
  SELECT *, CASE WHEN m1 IS NULL AND m2 IS NULL THEN 'unknown'
                 WHEN (m1 IS NULL AND g2 IS NULL) OR (m2 IS NULL AND g1 IS NULL) THEN 'unknown'
                 WHEN m1 IS NULL OR m2 IS NULL THEN 'neither'
                 WHEN m1 = m2 THEN 'siblings'
                 WHEN g1 IS NULL AND g2 IS NULL THEN 'unknown'
                 WHEN g1 = g2 THEN 'cousins'
                 ELSE 'neither' END AS relation
  FROM k)
SELECT question_id, id1, id2, CASE WHEN relation = 'unknown' THEN NULL ELSE relation = 'cousins' END AS are_cousins, relation
FROM c
