-- Every log row re-screened with both detectors against the current blocklist.
WITH k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
ms AS (SELECT comment_id, ts_set(text) AS s FROM comment_log),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT comment_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT comment_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY comment_id, entry_id),
b AS (SELECT comment_id, max(shared / uni) AS best, bool_or(shared * 20 >= uni * 13) AS hit FROM p GROUP BY comment_id),
r AS (SELECT l.comment_id, l.status AS stored_status, k.key IS NOT NULL AS exact_hit,
             coalesce(b.best, 0.0) AS best_similarity,
             CASE WHEN k.key IS NOT NULL OR coalesce(b.hit, false) THEN 'Blocked' ELSE 'Allowed' END AS new_status
      FROM comment_log l LEFT JOIN b USING (comment_id) LEFT JOIN k ON k.key = ts_key(l.text))
SELECT *, stored_status IS DISTINCT FROM new_status AS changed FROM r
