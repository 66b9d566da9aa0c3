-- Per acting account: valid blocks and unblocks that agree with both detectors' current verdict.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, comment_id, admin_id, lower(trim(action)) AS kind FROM mod_actions),
v AS (SELECT a.* FROM a JOIN comment_log l USING (comment_id) WHERE kind IN ('block', 'unblock')),
rows AS (SELECT comment_id, text FROM comment_log WHERE comment_id IN (SELECT comment_id FROM v)),
k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
ms AS (SELECT comment_id, ts_set(text) AS s FROM rows),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT comment_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT comment_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY comment_id, entry_id),
b AS (SELECT comment_id, bool_or(shared * 20 >= uni * 13) AS hit FROM p GROUP BY comment_id),
s AS (SELECT rows.comment_id, (k.key IS NOT NULL OR coalesce(b.hit, false)) AS blocked_now
      FROM rows LEFT JOIN b USING (comment_id) LEFT JOIN k ON k.key = ts_key(rows.text)),
j AS (SELECT v.admin_id, count(*) AS actions, count(*) FILTER (WHERE (kind = 'block') = blocked_now) AS agree
      FROM v JOIN s USING (comment_id) GROUP BY v.admin_id)
SELECT j.admin_id, acc.user_name, j.actions, j.agree, j.actions - j.agree AS disagree,
       CAST(floor(j.agree::DOUBLE / j.actions * 100 + 0.5) AS INTEGER) AS agreement_percentage
FROM j LEFT JOIN accounts acc ON acc.admin_id = j.admin_id
