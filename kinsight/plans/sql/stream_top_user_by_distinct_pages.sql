-- The user with the most distinct pages; ties to the smallest user id.
SELECT user_id, count(DISTINCT page_id) AS n_pages FROM page_visits
GROUP BY user_id ORDER BY n_pages DESC, user_id ASC LIMIT 1
