-- Messages, blocks, distinct authors and the busiest author per UTC day.
WITH d AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, user_id, status FROM comment_log
  WHERE created_at IS NOT NULL),
per_user AS (
  SELECT day, user_id, count(*) AS n FROM d WHERE user_id IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT day, user_id AS top_user_id, n AS top_user_messages,
         row_number() OVER (PARTITION BY day ORDER BY n DESC, user_id ASC) AS r FROM per_user)
SELECT d.day, count(*) AS messages, count(*) FILTER (WHERE status = 'Blocked') AS blocked_count,
       count(DISTINCT user_id) AS distinct_users, any_value(top_user_id) AS top_user_id,
       any_value(top_user_messages) AS top_user_messages
FROM d LEFT JOIN (SELECT * FROM top WHERE r = 1) t USING (day)
GROUP BY d.day
