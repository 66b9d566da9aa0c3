-- Next log version: deletes remove rows, the latest block/unblock decides the status.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, admin_id, lower(trim(action)) AS kind, acted_at
           FROM mod_actions),
v AS (SELECT a.* FROM a JOIN comment_log l USING (comment_id) WHERE kind IN ('block', 'unblock', 'delete')),
del AS (SELECT DISTINCT comment_id FROM v WHERE kind = 'delete'),
last AS (SELECT comment_id, kind, acted_at FROM (
           SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY acted_at DESC, action_id DESC) AS r
           FROM v WHERE kind <> 'delete') WHERE r = 1)
SELECT l.comment_id, l.user_id, l.username, l.text,
       CASE last.kind WHEN 'block' THEN 'Blocked' WHEN 'unblock' THEN 'Allowed' ELSE l.status END AS status,
       l.created_at, coalesce(last.acted_at, l.updated_at) AS updated_at, l."timestamp"
FROM comment_log l LEFT JOIN last USING (comment_id)
WHERE l.comment_id NOT IN (SELECT comment_id FROM del)
