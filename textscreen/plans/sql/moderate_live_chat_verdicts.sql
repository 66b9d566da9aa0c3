-- Verdicts by the entries and taught texts in force when each record arrived.
WITH a AS (SELECT DISTINCT ON (action_id) comment_id, acted_at FROM mod_actions WHERE lower(trim(action)) = 'block'),
taught AS (SELECT ts_key(l.text) AS key, min(acted_at) AS since FROM a JOIN comment_log l USING (comment_id)
           WHERE l.text IS NOT NULL AND regexp_replace(l.text, '@TRIM@', '', 'g') <> '' GROUP BY 1),
entry AS (SELECT ts_key(b.text) AS key, min(coalesce(created_at, TIMESTAMPTZ '0001-01-01 00:00:00+00')) AS since
          FROM blocklist b WHERE b.text IS NOT NULL GROUP BY 1),
m AS (SELECT msg.*, coalesce(entry.since <= broker_ts, false) AS e, coalesce(taught.since <= broker_ts, false) AS t
      FROM @MESSAGES@ msg LEFT JOIN entry ON entry.key = ts_key(msg.text) AND entry.key <> ''
      LEFT JOIN taught ON taught.key = ts_key(msg.text) AND taught.key <> '')
SELECT record_id, user_id, username, text, CASE WHEN e OR t THEN 'Blocked' ELSE 'Allowed' END AS status, t AND NOT e AS learned FROM m
