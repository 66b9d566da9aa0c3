-- Comments named by valid block actions, blocked at the latest block time.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, lower(trim(action)) AS kind, acted_at FROM mod_actions)
SELECT a.comment_id, 'Blocked' AS status, max(a.acted_at) AS updated_at
FROM a JOIN comment_log l USING (comment_id) WHERE kind = 'block' GROUP BY a.comment_id
