-- Number of result rows of each kinship question.
WITH RECURSIVE down(root_id, root_name, person_id, depth) AS (
  SELECT person_id, name, person_id, 0 FROM people WHERE mother_id IS NULL
  UNION ALL
  SELECT d.root_id, d.root_name, p.person_id, d.depth + 1
  FROM down d JOIN people p ON p.mother_id = d.person_id WHERE d.depth < 101),
q AS (SELECT DISTINCT question_id FROM kin_questions)
SELECT 'cousins' AS question, count(*) AS n_rows FROM q
UNION ALL SELECT 'ancestor', count(*) FROM q
UNION ALL SELECT 'top_root_deepest', CAST(least(count(*), 1) AS BIGINT) FROM down
UNION ALL SELECT 'top_root_descendants', CAST(least(count(*), 1) AS BIGINT) FROM down
