-- Visit count and total time per user and page; a line delivered twice counts once.
WITH v AS (SELECT DISTINCT user_id, page_id, dwell, log_file, line_no FROM page_visits)
SELECT user_id, page_id, count(*) AS n_visits, CAST(sum(dwell) AS BIGINT) AS total_dwell
FROM v GROUP BY user_id, page_id
