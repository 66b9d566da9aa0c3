-- Distinct non-empty message keys and how many are blocklist keys (exact part of the audit).
WITH k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
m AS (SELECT DISTINCT ts_key(text) AS key FROM @MESSAGES@ WHERE ts_key(text) <> '')
SELECT count(*) AS distinct_keys, count(k.key) AS true_hits FROM m LEFT JOIN k USING (key)
