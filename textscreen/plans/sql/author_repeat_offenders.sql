-- Authors blocked on at least half of their rows on at least three days with three or more rows.
WITH d AS (SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
                  count(*) FILTER (WHERE status = 'Blocked') AS b
           FROM comment_log WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
o AS (SELECT * FROM d WHERE n >= 3 AND b * 2 >= n * 1)
SELECT user_id, count(*) AS offending_days, min(day) AS first_day, max(day) AS last_day,
       CAST(sum(b) AS BIGINT) AS blocked_count, CAST(sum(n) AS BIGINT) AS total_count
FROM o GROUP BY user_id HAVING count(*) >= 3
