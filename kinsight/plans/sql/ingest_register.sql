-- One person row per id whose good register lines all agree.
WITH l AS (
  SELECT register_file, line_no, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b0
  FROM register_lines),
b AS (SELECT *, CASE WHEN suffix(b0, chr(13)) THEN left(b0, length(b0) - 1) ELSE b0 END AS body FROM l),
f AS (SELECT *, string_split(body, chr(9)) AS fs FROM b),
parsed AS (
  SELECT register_file, line_no, line,
    CASE WHEN body = '' THEN 'empty_line'
         WHEN len(fs) <> 3 THEN 'wrong_field_count'
         WHEN NOT regexp_full_match(fs[2], '[0-9]+') THEN 'bad_person_id'
         WHEN TRY_CAST(fs[2] AS BIGINT) IS NULL THEN 'person_id_out_of_range'
         WHEN fs[3] <> 'None' AND NOT regexp_full_match(fs[3], '[0-9]+') THEN 'bad_mother_id'
         WHEN fs[3] <> 'None' AND TRY_CAST(fs[3] AS BIGINT) IS NULL THEN 'mother_id_out_of_range'
    END AS reason,
    fs[1] AS name, TRY_CAST(fs[2] AS BIGINT) AS person_id,
    CASE WHEN fs[3] = 'None' THEN NULL ELSE TRY_CAST(fs[3] AS BIGINT) END AS mother_id
  FROM f),
good AS (SELECT * FROM parsed WHERE reason IS NULL),
conflicting AS (SELECT person_id FROM (SELECT DISTINCT person_id, name, mother_id FROM good) GROUP BY person_id HAVING count(*) > 1),
reg_people AS (SELECT DISTINCT name, person_id, mother_id FROM good WHERE person_id NOT IN (SELECT person_id FROM conflicting))
SELECT name, person_id, mother_id FROM reg_people
