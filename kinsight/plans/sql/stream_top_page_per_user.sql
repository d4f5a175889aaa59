-- Per user, the page (more than one visit) with the most total time; null totals lowest, ties to the smallest page.
WITH v AS (SELECT DISTINCT user_id, page_id, dwell, log_file, line_no FROM page_visits),
s AS (SELECT user_id, page_id, count(*) AS n_visits, CAST(sum(dwell) AS BIGINT) AS total_dwell
      FROM v GROUP BY user_id, page_id HAVING count(*) > 1),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_dwell DESC NULLS LAST, page_id ASC) AS rn FROM s)
SELECT user_id, page_id, n_visits, total_dwell FROM r WHERE rn = 1
