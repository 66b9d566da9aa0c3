-- Every log row newest first with report status and attribution.
WITH b AS (SELECT comment_id, coalesce(ts_lower(text), '') AS t FROM comment_log WHERE status = 'Blocked'),
m AS (SELECT b.comment_id, min(e.entry_id) AS mid
      FROM b JOIN blocklist e ON e.text IS NOT NULL AND contains(b.t, e.text) GROUP BY b.comment_id),
attr AS (SELECT b.comment_id, CASE WHEN e.source = 'admin' THEN 'admin' ELSE 'system' END AS blocked_by
         FROM b LEFT JOIN m USING (comment_id) LEFT JOIN blocklist e ON e.entry_id = m.mid)
SELECT row_number() OVER (ORDER BY l.created_at DESC NULLS LAST, l.comment_id DESC) AS feed_rank,
       l.comment_id AS id, l.text, l.username AS user_name,
       CASE WHEN l.status = 'Blocked' THEN 'blocked' ELSE 'normal' END AS status,
       attr.blocked_by, l.created_at AS event_time
FROM comment_log l LEFT JOIN attr USING (comment_id)
