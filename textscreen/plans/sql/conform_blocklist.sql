-- Entries satisfying the declared model, conformed; the oldest duplicate is kept.
WITH c AS (
  SELECT entry_id, ts_lower(trimmed_text) AS ctext,
         coalesce(source, 'system') AS csource, admin_id FROM (SELECT *, regexp_replace(text, '@TRIM@', '', 'g') AS trimmed_text FROM blocklist)),
v AS (SELECT *, row_number() OVER (PARTITION BY ctext ORDER BY entry_id) AS r
      FROM c WHERE ctext IS NOT NULL AND ctext <> '' AND csource IN ('system', 'admin'))
SELECT entry_id, ctext AS text, csource AS source, admin_id FROM v WHERE r = 1
