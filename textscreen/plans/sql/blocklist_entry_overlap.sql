-- Pairs of blocklist entries whose token sets reach Jaccard 0.65.
WITH es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT a.entry_id AS entry_id_a, b.entry_id AS entry_id_b, count(*) AS shared,
             any_value(a.n) + any_value(b.n) - count(*) AS uni
      FROM et a JOIN et b ON a.tok = b.tok AND a.entry_id < b.entry_id GROUP BY 1, 2)
SELECT entry_id_a, entry_id_b, shared / uni AS similarity FROM p WHERE shared * 20 >= uni * 13
