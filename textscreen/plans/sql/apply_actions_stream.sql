-- The log with every comment's deciding action worked in, and who blocked it when.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, admin_id, lower(trim(action)) AS kind, acted_at
           FROM mod_actions),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY acted_at DESC, action_id DESC) AS r
                        FROM a WHERE kind IN ('block', 'unblock')) WHERE r = 1)
SELECT l.comment_id, l.user_id, l.username, l.text,
       CASE kind WHEN 'block' THEN 'Blocked' WHEN 'unblock' THEN 'Allowed' ELSE l.status END AS status,
       l.created_at, coalesce(acted_at, l.updated_at) AS updated_at, l."timestamp",
       CASE WHEN kind = 'block' THEN c.user_name END AS blocked_by, CASE WHEN kind = 'block' THEN acted_at END AS blocked_at
FROM comment_log l LEFT JOIN last USING (comment_id) LEFT JOIN accounts c ON c.admin_id = last.admin_id
WHERE l.comment_id NOT IN (SELECT comment_id FROM a WHERE kind = 'delete')
