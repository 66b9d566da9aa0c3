-- Messages blocked by similarity, credited to their best (least-id) entry.
WITH msg AS (SELECT * FROM @MESSAGES@),
ms AS (SELECT record_id, ts_set(text) AS s FROM msg),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT record_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT record_id, entry_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY record_id, entry_id),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY shared / uni DESC, entry_id) AS rk FROM p),
best AS (SELECT r.record_id, r.entry_id, shared / uni AS sim FROM r WHERE rk = 1 AND shared * 20 >= uni * 13)
SELECT best.entry_id, count(*) AS messages, count(DISTINCT msg.user_id) AS distinct_users, avg(sim) AS mean_similarity
FROM best JOIN msg USING (record_id) GROUP BY best.entry_id
