-- Visits (a line delivered twice counts once) and distinct users per page.
WITH v AS (SELECT DISTINCT user_id, page_id, log_file, line_no FROM page_visits)
SELECT page_id, count(*) AS n_visits, count(DISTINCT user_id) AS n_users FROM v GROUP BY page_id
