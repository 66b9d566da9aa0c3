-- Blocklist keys that stand in a message's key as whole words.
WITH msg AS (SELECT record_id, ts_key(m.text) AS key FROM @MESSAGES@ m),
k AS (SELECT ts_key(b.text) AS phrase, min(entry_id) AS first_entry_id FROM blocklist b
      WHERE b.text IS NOT NULL AND len(ts_tokens(b.text)) > 0 GROUP BY 1),
t AS (SELECT DISTINCT key FROM msg WHERE key <> ''),
f AS (SELECT key, count(*) AS phrase_count, min((-len(string_split(phrase, ' ')), phrase, first_entry_id)) AS b
      FROM t JOIN k ON contains(' ' || key || ' ', ' ' || phrase || ' ') GROUP BY key)
SELECT record_id, coalesce(phrase_count, 0) AS phrase_count, b[2] AS phrase, b[3] AS first_entry_id,
       CASE WHEN phrase_count > 0 THEN 'Blocked' ELSE 'Allowed' END AS status
FROM msg LEFT JOIN f USING (key)
