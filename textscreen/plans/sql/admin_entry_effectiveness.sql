-- Per moderator: admin entries, entries that fire and messages they block exactly.
WITH adm AS (SELECT entry_id, admin_id, ts_key(text) AS key FROM blocklist
             WHERE source = 'admin' AND admin_id IS NOT NULL),
mk AS (SELECT record_id, ts_key(text) AS key FROM @MESSAGES@),
fires AS (SELECT DISTINCT key FROM mk WHERE key <> ''),
e AS (SELECT admin_id, count(*) AS entries, count(*) FILTER (WHERE key IN (SELECT key FROM fires)) AS firing_entries
      FROM adm GROUP BY admin_id),
b AS (SELECT a.admin_id, count(DISTINCT mk.record_id) AS messages_blocked
      FROM adm a JOIN mk ON mk.key = a.key AND mk.key <> '' GROUP BY a.admin_id)
SELECT e.admin_id, acc.user_name, e.entries, e.firing_entries, coalesce(b.messages_blocked, 0) AS messages_blocked
FROM e LEFT JOIN b USING (admin_id) LEFT JOIN accounts acc ON acc.admin_id = e.admin_id
