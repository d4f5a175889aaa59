-- Among pages with at least six distinct users, those with the most visits (ties kept).
WITH v AS (SELECT DISTINCT user_id, page_id, log_file, line_no FROM page_visits),
s AS (SELECT page_id, count(*) AS n_visits, count(DISTINCT user_id) AS n_users
      FROM v GROUP BY page_id HAVING count(DISTINCT user_id) >= 6)
SELECT * FROM s WHERE n_visits = (SELECT max(n_visits) FROM s)
