-- Six dashboard numbers over the log at as_of 2025-03-30 20:00:00 UTC.
WITH c AS (
  SELECT count(*) AS total_count,
         count(*) FILTER (WHERE status = 'Blocked') AS blocked_count,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-30 19:00:00+00') AS total_last_hour,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-03-30 19:00:00+00' AND status = 'Blocked') AS blocked_last_hour
  FROM comment_log)
SELECT total_count, blocked_count,
       CAST(CASE WHEN total_count = 0 THEN 0 ELSE floor(blocked_count::DOUBLE / total_count * 100 + 0.5) END AS INTEGER) AS blocked_percentage,
       total_last_hour, blocked_last_hour,
       CAST(CASE WHEN total_last_hour = 0 THEN 0 ELSE floor(blocked_last_hour::DOUBLE / total_last_hour * 100 + 0.5) END AS INTEGER) AS blocked_percentage_last_hour
FROM c
