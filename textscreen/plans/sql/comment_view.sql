-- Report-shaped log rows with the epoch-millisecond fallback for the event time.
SELECT comment_id AS id, text, username AS user_name, status AS raw_status,
       CASE WHEN status = 'Blocked' THEN 'blocked' ELSE 'normal' END AS view_status,
       coalesce(created_at, (make_timestamp_ms("timestamp") AT TIME ZONE 'UTC')) AS event_time
FROM comment_log
