-- Rows and blocks per UTC hour of creation.
WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
         count(*) AS total_count, count(*) FILTER (WHERE status = 'Blocked') AS blocked_count
  FROM comment_log WHERE created_at IS NOT NULL GROUP BY 1)
SELECT hour_start, total_count, blocked_count,
       CAST(floor(blocked_count::DOUBLE / total_count * 100 + 0.5) AS INTEGER) AS blocked_percentage
FROM h
