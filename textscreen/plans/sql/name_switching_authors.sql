-- Authors posting under two or more display names within one UTC hour.
WITH h AS (
  SELECT user_id, time_bucket(INTERVAL 1 HOUR, created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
         list_sort(list_distinct(list(username))) AS names, count(*) AS messages
  FROM comment_log WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT user_id, hour_start, names, CAST(len(names) AS BIGINT) AS name_count, messages FROM h WHERE len(names) >= 2
