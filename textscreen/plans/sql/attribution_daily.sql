-- Blocked rows per UTC day split by admin and system attribution.
WITH b AS (SELECT comment_id, created_at, coalesce(ts_lower(text), '') AS t FROM comment_log
           WHERE status = 'Blocked' AND created_at IS NOT NULL),
m AS (SELECT b.comment_id, min(e.entry_id) AS mid
      FROM b JOIN blocklist e ON e.text IS NOT NULL AND contains(b.t, e.text) GROUP BY b.comment_id),
x AS (SELECT b.created_at, m.mid, e.source FROM b LEFT JOIN m USING (comment_id)
      LEFT JOIN blocklist e ON e.entry_id = m.mid)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS blocked_count,
       count(*) FILTER (WHERE source = 'admin') AS by_admin,
       count(*) FILTER (WHERE source IS DISTINCT FROM 'admin') AS by_system,
       count(*) FILTER (WHERE mid IS NULL) AS unmatched
FROM x GROUP BY 1
