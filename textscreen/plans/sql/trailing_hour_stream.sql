-- Rows created in the hour before every whole minute.
WITH m AS (SELECT date_trunc('minute', created_at) AS minute, count(*) AS n, count(*) FILTER (WHERE status = 'Blocked') AS b
           FROM comment_log WHERE created_at IS NOT NULL GROUP BY 1),
h AS (SELECT minute + to_minutes(later) AS as_of, sum(n)::BIGINT AS total_last_hour, sum(b)::BIGINT AS blocked_last_hour
      FROM m, range(1, 61) r(later) GROUP BY 1)
SELECT *, floor(blocked_last_hour::DOUBLE / total_last_hour * 100 + 0.5)::INTEGER AS blocked_percentage_last_hour FROM h
