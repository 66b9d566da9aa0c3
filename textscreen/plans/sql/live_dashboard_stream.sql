-- Total and blocked counts of the whole log with the whole-number block rate.
WITH c AS (SELECT count(*) AS total_count, count(*) FILTER (WHERE status = 'Blocked') AS blocked_count FROM comment_log)
SELECT total_count, blocked_count,
       CAST(CASE WHEN total_count = 0 THEN 0 ELSE floor(blocked_count::DOUBLE / total_count * 100 + 0.5) END AS INTEGER) AS blocked_percentage
FROM c
