-- Exact key hit or Jaccard of at least 0.65.
WITH msg AS (SELECT * FROM @MESSAGES@),
k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
ms AS (SELECT record_id, ts_set(text) AS s FROM msg),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT record_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT record_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY record_id, entry_id),
b AS (SELECT record_id, max(shared / uni) AS best, bool_or(shared * 20 >= uni * 13) AS hit FROM p GROUP BY record_id)
SELECT msg.record_id, k.key IS NOT NULL AS exact_hit, coalesce(b.best, 0.0) AS best_similarity,
       CASE WHEN k.key IS NOT NULL OR coalesce(b.hit, false) THEN 'Blocked' ELSE 'Allowed' END AS status
FROM msg LEFT JOIN b USING (record_id) LEFT JOIN k ON k.key = ts_key(msg.text)
