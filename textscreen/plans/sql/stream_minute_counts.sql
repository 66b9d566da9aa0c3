-- Records, decodable messages and exact-key blocks per UTC minute of broker time.
WITH r AS (SELECT record_id, broker_ts FROM chat_records),
m AS (SELECT record_id, ts_key(text) AS key FROM @MESSAGES@),
k AS (SELECT DISTINCT ts_key(text) AS key FROM blocklist WHERE text IS NOT NULL AND ts_key(text) <> '')
SELECT time_bucket(INTERVAL 1 MINUTE, r.broker_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
       count(*) AS records, count(m.record_id) AS messages, count(k.key) AS blocked
FROM r LEFT JOIN m USING (record_id) LEFT JOIN k ON k.key = m.key
GROUP BY 1
