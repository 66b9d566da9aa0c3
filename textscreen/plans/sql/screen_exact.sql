-- Exact screening of decoded messages against normalized blocklist keys.
WITH k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> '')
SELECT m.record_id, ts_key(m.text) AS processed_text,
       CASE WHEN k.key IS NOT NULL THEN 'Blocked' ELSE 'Allowed' END AS status
FROM @MESSAGES@ m LEFT JOIN k ON k.key = ts_key(m.text)
