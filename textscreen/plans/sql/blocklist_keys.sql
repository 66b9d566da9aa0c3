-- Distinct non-empty normalized blocklist keys.
SELECT ts_key(text) AS key, min(entry_id) AS first_entry_id, count(*) AS entries
FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> '' GROUP BY 1
