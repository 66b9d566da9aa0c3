-- Comments named by valid unblock actions, restored at the latest unblock time.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, lower(trim(action)) AS kind, acted_at FROM mod_actions)
SELECT a.comment_id, 'Allowed' AS status, max(a.acted_at) AS updated_at
FROM a JOIN comment_log l USING (comment_id) WHERE kind = 'unblock' GROUP BY a.comment_id
