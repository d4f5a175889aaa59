-- Number of result rows of each of the three visit questions (V = 1, U = 6).
WITH v AS (SELECT DISTINCT user_id, page_id, dwell, log_file, line_no FROM page_visits),
s AS (SELECT user_id, page_id, count(*) AS n_visits, sum(dwell) AS total_dwell FROM v GROUP BY user_id, page_id),
p AS (SELECT page_id, sum(n_visits) AS n_visits, count(*) AS n_users FROM s GROUP BY page_id HAVING count(*) >= 6)
SELECT 'top_user' AS question, CAST(least(count(DISTINCT user_id), 1) AS BIGINT) AS n_rows FROM page_visits
UNION ALL
SELECT 'top_page_per_user', count(DISTINCT user_id) FROM s WHERE n_visits > 1
UNION ALL
SELECT 'most_visited_pages', count(*) FROM p WHERE n_visits = (SELECT max(n_visits) FROM p)
