-- People whose id differs in one digit from a mother id without a row, unless they descend from it.
WITH RECURSIVE dangling AS (
  SELECT mother_id AS id, count(*) AS n_children FROM people
  WHERE mother_id IS NOT NULL AND mother_id NOT IN (SELECT person_id FROM people) GROUP BY mother_id),
below(top_id, person_id) AS (
  SELECT mother_id, person_id FROM people WHERE mother_id IN (SELECT id FROM dangling)
  UNION
  SELECT b.top_id, p.person_id FROM below b JOIN people p ON p.mother_id = b.person_id)
SELECT d.id AS dangling_id, p.person_id AS candidate_id, p.name AS candidate_name, d.n_children
FROM dangling d JOIN people p ON length(p.person_id::VARCHAR) = length(d.id::VARCHAR)
  AND sign(p.person_id) = sign(d.id) AND hamming(p.person_id::VARCHAR, d.id::VARCHAR) = 1
WHERE NOT EXISTS (SELECT 1 FROM below b WHERE b.top_id = d.id AND b.person_id = p.person_id)
