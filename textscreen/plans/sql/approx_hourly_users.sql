-- Exact counterpart of the approximate distinct-author count per UTC hour.
SELECT time_bucket(INTERVAL 1 HOUR, created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM comment_log WHERE created_at IS NOT NULL GROUP BY 1
