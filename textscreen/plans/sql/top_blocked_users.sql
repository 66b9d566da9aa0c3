-- The twenty authors with the most blocked rows.
WITH u AS (
  SELECT user_id, count(*) FILTER (WHERE status = 'Blocked') AS blocked_count, count(*) AS total_count
  FROM comment_log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY blocked_count DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, blocked_count, total_count
FROM u WHERE blocked_count > 0
ORDER BY blocked_count DESC, user_id ASC LIMIT 20
