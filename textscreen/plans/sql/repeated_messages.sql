-- Keys posted by at least five distinct authors.
WITH k AS (
  SELECT ts_key(text) AS key, user_id, status, created_at FROM comment_log WHERE text IS NOT NULL)
SELECT key, count(*) AS row_count, count(DISTINCT user_id) AS distinct_users,
       count(*) FILTER (WHERE status = 'Blocked') AS blocked_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM k WHERE key <> '' GROUP BY key HAVING count(DISTINCT user_id) >= 5
