-- Page 3 (rows 21-30) of the search for 'free'.
WITH s AS (SELECT * FROM comment_log
           WHERE contains(coalesce(ts_lower(text), ''), 'free') OR contains(coalesce(ts_lower(username), ''), 'free')),
m AS (SELECT s.comment_id, min(e.entry_id) AS mid FROM s
      JOIN blocklist e ON s.status = 'Blocked' AND e.text IS NOT NULL AND contains(coalesce(ts_lower(s.text), ''), e.text)
      GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY s.created_at DESC NULLS LAST, s.comment_id DESC) AS match_rank,
       s.comment_id AS id, s.text, s.username AS user_name,
       CASE WHEN s.status = 'Blocked' THEN 'blocked' ELSE 'normal' END AS status,
       CASE WHEN s.status = 'Blocked' THEN CASE WHEN e.source = 'admin' THEN 'admin' ELSE 'system' END END AS blocked_by,
       s.created_at AS event_time
      FROM s LEFT JOIN m USING (comment_id) LEFT JOIN blocklist e ON e.entry_id = m.mid)
SELECT * FROM r WHERE match_rank BETWEEN 21 AND 30
