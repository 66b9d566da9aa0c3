-- Entries with no exact or best-similar hit since 2025-03-24 00:00:00 UTC, with all-time hits.
WITH msg AS (SELECT * FROM @MESSAGES@),
k AS (SELECT record_id, broker_ts, ts_key(text) AS key FROM msg),
ms AS (SELECT record_id, ts_set(text) AS s FROM msg),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT record_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT record_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY record_id, entry_id),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY shared / uni DESC, entry_id) AS rk FROM p),
sim AS (SELECT r.entry_id, count(*) AS similar_hits, max(k.broker_ts) AS similar_last
        FROM r JOIN k USING (record_id) WHERE rk = 1 AND shared * 20 >= uni * 13 GROUP BY r.entry_id),
ex AS (SELECT key, count(*) AS exact_hits, max(broker_ts) AS exact_last FROM k
       WHERE key IN (SELECT ts_key(text) FROM blocklist WHERE text IS NOT NULL) AND key <> '' GROUP BY key),
e AS (SELECT b.entry_id, b.text, b.source, ts_key(b.text) AS key, len(es.s) AS ntok
      FROM blocklist b JOIN es USING (entry_id)),
j AS (SELECT e.entry_id, e.text, e.source, coalesce(ex.exact_hits, 0) AS exact_hits,
             coalesce(sim.similar_hits, 0) AS similar_hits,
             CASE WHEN ex.exact_last IS NULL THEN sim.similar_last WHEN sim.similar_last IS NULL THEN ex.exact_last
                  ELSE greatest(ex.exact_last, sim.similar_last) END AS last_hit
      FROM e LEFT JOIN ex ON ex.key = e.key LEFT JOIN sim USING (entry_id)
      WHERE (e.key IS NOT NULL AND e.key <> '') OR e.ntok > 0)
SELECT * FROM j WHERE last_hit IS NULL OR last_hit < TIMESTAMPTZ '2025-03-24 00:00:00+00'
