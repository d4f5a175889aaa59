-- Typed visits from raw log lines: three tab-separated ASCII-digit fields after one trailing CR is removed.
WITH l AS (
  SELECT log_file, line_no, line, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM visit_log_lines),
f AS (SELECT *, string_split(body, chr(9)) AS fs FROM l),
parsed AS (
  SELECT log_file, line_no, line, landed_at,
    CASE WHEN body = '' THEN 'empty_line'
         WHEN regexp_full_match(body, '[ \t]*') THEN 'blank_line'
         WHEN len(fs) <> 3 THEN 'wrong_field_count'
         WHEN fs[1] = '' OR fs[2] = '' OR fs[3] = '' THEN 'empty_field'
         WHEN NOT (regexp_full_match(fs[1], '[0-9]+') AND regexp_full_match(fs[2], '[0-9]+')
                   AND regexp_full_match(fs[3], '[0-9]+')) THEN 'not_a_number'
         WHEN TRY_CAST(fs[1] AS BIGINT) IS NULL OR TRY_CAST(fs[2] AS BIGINT) IS NULL
              OR TRY_CAST(fs[3] AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason,
    TRY_CAST(fs[1] AS BIGINT) AS user_id, TRY_CAST(fs[2] AS BIGINT) AS page_id, TRY_CAST(fs[3] AS BIGINT) AS dwell
  FROM f),
visits AS (SELECT DISTINCT log_file, line_no, user_id, page_id, dwell, landed_at FROM parsed WHERE reason IS NULL)
SELECT log_file, line_no, user_id, page_id, dwell, landed_at FROM visits
