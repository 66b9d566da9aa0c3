-- Entries added per UTC day and source with running totals.
WITH d AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS entries
  FROM blocklist WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT day, source, entries,
       CAST(sum(entries) OVER (PARTITION BY source ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM d
