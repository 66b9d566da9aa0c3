-- Five most recently updated blocked rows with attribution.
WITH top AS (SELECT * FROM comment_log WHERE status = 'Blocked'
             ORDER BY updated_at DESC NULLS LAST, comment_id DESC LIMIT 5),
m AS (SELECT t.comment_id, min(e.entry_id) AS mid FROM top t
      JOIN blocklist e ON e.text IS NOT NULL AND contains(coalesce(ts_lower(t.text), ''), e.text) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY t.updated_at DESC NULLS LAST, t.comment_id DESC) AS INTEGER) AS rank,
       t.comment_id AS id, t.text, t.username AS user_name, t.status,
       CASE WHEN e.source = 'admin' THEN 'admin' ELSE 'system' END AS blocked_by,
       coalesce(t.created_at, (make_timestamp_ms(t."timestamp") AT TIME ZONE 'UTC')) AS event_time
FROM top t LEFT JOIN m USING (comment_id) LEFT JOIN blocklist e ON e.entry_id = m.mid
