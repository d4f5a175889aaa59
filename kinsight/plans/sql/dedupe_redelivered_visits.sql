-- Every delivered line once.
SELECT DISTINCT user_id, page_id, dwell, log_file, line_no, landed_at FROM page_visits
