-- Sessions of an author: rows at most 30 minutes after the author's row before.
WITH r AS (SELECT user_id, created_at AS t, status = 'Blocked' AS b FROM comment_log WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS first FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t)),
s AS (SELECT *, sum(first::INT) OVER (PARTITION BY user_id ORDER BY t) AS n FROM g),
m AS (SELECT *, min(t) FILTER (WHERE b) OVER (PARTITION BY user_id, n) AS block FROM s)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS messages,
       count(*) FILTER (WHERE b) AS blocked_count, count(*) FILTER (WHERE t > block) AS after_block
FROM m GROUP BY user_id, n
