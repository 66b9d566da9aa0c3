-- Blocks, unblocks, deletes, comments touched and active period per acting account.
WITH a AS (
  SELECT DISTINCT ON (action_id) action_id, comment_id, admin_id, lower(trim(action)) AS kind, acted_at
  FROM mod_actions),
v AS (SELECT * FROM a WHERE kind IN ('block', 'unblock', 'delete'))
SELECT v.admin_id, any_value(acc.user_name) AS user_name,
       count(*) FILTER (WHERE kind = 'block') AS blocks,
       count(*) FILTER (WHERE kind = 'unblock') AS unblocks,
       count(*) FILTER (WHERE kind = 'delete') AS deletes,
       count(DISTINCT comment_id) AS comments, min(acted_at) AS first_action, max(acted_at) AS last_action
FROM v LEFT JOIN accounts acc ON acc.admin_id = v.admin_id
GROUP BY v.admin_id
