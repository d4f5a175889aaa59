-- People with no recorded mother.
SELECT person_id AS root_id, name AS root_name FROM people WHERE mother_id IS NULL
