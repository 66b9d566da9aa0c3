-- Per-author volume, blocks, rate, activity span and distinct display names.
WITH u AS (
  SELECT user_id, count(*) AS messages, count(*) FILTER (WHERE status = 'Blocked') AS blocked_count,
         min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT username) AS usernames
  FROM comment_log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, messages, blocked_count,
       CAST(floor(blocked_count::DOUBLE / messages * 100 + 0.5) AS INTEGER) AS blocked_percentage,
       first_seen, last_seen, usernames
FROM u
