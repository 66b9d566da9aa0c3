-- Comments kept blocked by moderators that neither detector blocks on the current blocklist.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, admin_id, lower(trim(action)) AS kind, acted_at
           FROM mod_actions),
v AS (SELECT a.* FROM a JOIN comment_log l USING (comment_id) WHERE kind IN ('block', 'unblock', 'delete')),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY acted_at DESC, action_id DESC) AS r
                        FROM v WHERE kind <> 'delete') WHERE r = 1 AND kind = 'block'
         AND comment_id NOT IN (SELECT comment_id FROM v WHERE kind = 'delete')),
rows AS (SELECT l.comment_id, l.text, last.admin_id, last.acted_at FROM comment_log l JOIN last USING (comment_id)),
k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
ms AS (SELECT comment_id, ts_set(text) AS s FROM rows),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT comment_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT comment_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY comment_id, entry_id),
b AS (SELECT comment_id, bool_or(shared * 20 >= uni * 13) AS hit FROM p GROUP BY comment_id)
SELECT rows.comment_id, rows.text, ts_key(rows.text) AS processed_text, rows.admin_id, rows.acted_at
FROM rows LEFT JOIN b USING (comment_id) LEFT JOIN k ON k.key = ts_key(rows.text)
WHERE k.key IS NULL AND NOT coalesce(b.hit, false)
