-- Exact hits per blocklist key: messages, distinct users and first and last broker time.
WITH k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
m AS (SELECT ts_key(text) AS key, user_id, broker_ts FROM @MESSAGES@)
SELECT k.key, count(m.key) AS hits, count(DISTINCT m.user_id) AS distinct_users,
       min(m.broker_ts) AS first_hit, max(m.broker_ts) AS last_hit
FROM k LEFT JOIN m USING (key) GROUP BY k.key
