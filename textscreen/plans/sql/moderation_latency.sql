-- Delay from comment creation to each valid action, per acting account.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, admin_id, lower(trim(action)) AS kind, acted_at
           FROM mod_actions),
d AS (SELECT a.admin_id, (epoch_us(a.acted_at) - epoch_us(l.created_at)) / 1e6 AS delay
      FROM a JOIN comment_log l USING (comment_id)
      WHERE kind IN ('block', 'unblock', 'delete') AND l.created_at IS NOT NULL)
SELECT admin_id, count(*) AS actions, count(*) FILTER (WHERE delay < 0) AS negative,
       avg(delay) AS mean_delay, quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM d GROUP BY admin_id
