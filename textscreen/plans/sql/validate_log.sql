-- Departures of the log from its declared model.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE username IS NULL) AS null_username,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Blocked', 'Allowed')) AS odd_status,
       count(*) FILTER (WHERE created_at IS NULL AND "timestamp" IS NULL) AS no_time,
       count(*) FILTER (WHERE updated_at < created_at) AS updated_before_created
FROM comment_log
