-- First blocklist entry (least id) whose stored text is a substring of the lowercased text.
WITH b AS (SELECT comment_id, coalesce(ts_lower(text), '') AS t FROM comment_log WHERE status = 'Blocked'),
m AS (SELECT b.comment_id, min(e.entry_id) AS matched_entry_id
      FROM b JOIN blocklist e ON e.text IS NOT NULL AND contains(b.t, e.text) GROUP BY b.comment_id)
SELECT b.comment_id, m.matched_entry_id,
       CASE WHEN e.source = 'admin' THEN 'admin' ELSE 'system' END AS blocked_by
FROM b LEFT JOIN m USING (comment_id) LEFT JOIN blocklist e ON e.entry_id = m.matched_entry_id
