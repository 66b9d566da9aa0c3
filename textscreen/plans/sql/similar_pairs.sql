-- Message-entry pairs with token-set Jaccard of at least 0.65 (13/20 exactly).
WITH ms AS (SELECT record_id, ts_set(text) AS s FROM @MESSAGES@),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT record_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT record_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY record_id, entry_id)
SELECT record_id, entry_id, shared / uni AS similarity FROM p WHERE shared * 20 >= uni * 13
