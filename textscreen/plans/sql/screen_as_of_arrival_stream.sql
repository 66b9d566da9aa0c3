-- Exact-key verdicts against the entries created at or before each record's broker time.
WITH m AS (SELECT record_id, broker_ts, ts_key(text) AS processed_text FROM @MESSAGES@),
e AS (SELECT entry_id, created_at, ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
hit AS (SELECT m.record_id, min(e.entry_id) AS matched_entry_id FROM m JOIN e
        ON e.key = m.processed_text AND (e.created_at IS NULL OR e.created_at <= m.broker_ts) GROUP BY 1)
SELECT m.record_id, m.broker_ts, m.processed_text,
       CASE WHEN hit.matched_entry_id IS NOT NULL THEN 'Blocked' ELSE 'Allowed' END AS status, hit.matched_entry_id
FROM m LEFT JOIN hit USING (record_id)
