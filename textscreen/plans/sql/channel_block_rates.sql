-- Messages of each channel and how many of them each detector blocks.
WITH raw AS (SELECT record_id, try(json_extract_string(try(decode(value)), '$.channel')) AS channel FROM chat_records),
msg AS (SELECT m.record_id, channel, m.text FROM @MESSAGES@ m JOIN raw USING (record_id)),
k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> ''),
ms AS (SELECT record_id, ts_set(text) AS s FROM msg),
es AS (SELECT entry_id, ts_set(text) AS s FROM blocklist),
mt AS (SELECT record_id, len(s) AS n, unnest(s) AS tok FROM ms WHERE len(s) > 0),
et AS (SELECT entry_id, len(s) AS n, unnest(s) AS tok FROM es WHERE len(s) > 0),
p AS (SELECT record_id, count(*) AS shared, any_value(mt.n) + any_value(et.n) - count(*) AS uni
      FROM mt JOIN et USING (tok) GROUP BY record_id, entry_id),
hit AS (SELECT DISTINCT record_id FROM p WHERE shared * 20 >= uni * 13),
v AS (SELECT msg.channel, k.key IS NOT NULL AS e, hit.record_id IS NOT NULL AS s
      FROM msg LEFT JOIN hit USING (record_id) LEFT JOIN k ON k.key = ts_key(msg.text)),
c AS (SELECT channel, count(*) AS messages, count(*) FILTER (WHERE e) AS exact_blocked,
             count(*) FILTER (WHERE s) AS similar_blocked, count(*) FILTER (WHERE e OR s) AS blocked_count FROM v GROUP BY channel)
SELECT *, floor(exact_blocked::DOUBLE / messages * 100 + 0.5)::INTEGER AS exact_percentage,
       floor(similar_blocked::DOUBLE / messages * 100 + 0.5)::INTEGER AS similar_percentage,
       floor(blocked_count::DOUBLE / messages * 100 + 0.5)::INTEGER AS blocked_percentage
FROM c
