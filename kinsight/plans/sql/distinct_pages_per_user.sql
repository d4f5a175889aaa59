-- Exact distinct pages per user.
SELECT user_id, count(DISTINCT page_id) AS n_pages FROM page_visits GROUP BY user_id
