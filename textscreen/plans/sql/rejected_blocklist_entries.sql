-- Entries failing the declared model, with the first rule broken.
WITH c AS (
  SELECT entry_id, text, source, ts_lower(trimmed_text) AS ctext,
         coalesce(source, 'system') AS csource FROM (SELECT *, regexp_replace(text, '@TRIM@', '', 'g') AS trimmed_text FROM blocklist)),
f AS (SELECT ctext, min(entry_id) AS first_id FROM c
      WHERE ctext IS NOT NULL AND ctext <> '' AND csource IN ('system', 'admin') GROUP BY ctext)
SELECT entry_id, text, source,
       CASE WHEN ctext IS NULL OR ctext = '' THEN 'missing_text'
            WHEN csource NOT IN ('system', 'admin') THEN 'bad_source'
            ELSE 'duplicate_text' END AS reason
FROM c LEFT JOIN f USING (ctext)
WHERE ctext IS NULL OR ctext = '' OR csource NOT IN ('system', 'admin') OR entry_id <> first_id
