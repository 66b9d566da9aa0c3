-- Distinct actions that cannot be applied: unknown comment first, then unknown kind.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM mod_actions)
SELECT a.action_id, a.comment_id, a.admin_id, a.action, a.acted_at,
       CASE WHEN l.comment_id IS NULL THEN 'unknown_comment' ELSE 'unknown_action' END AS reason
FROM a LEFT JOIN comment_log l ON l.comment_id = a.comment_id
WHERE l.comment_id IS NULL OR a.action IS NULL OR lower(trim(a.action)) NOT IN ('block', 'unblock', 'delete')
