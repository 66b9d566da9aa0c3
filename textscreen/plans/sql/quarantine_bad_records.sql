-- Records that decoding drops, with the reason.
WITH r AS (SELECT record_id, broker_ts, value, try(decode(value)) AS s FROM chat_records),
p AS (SELECT *, s IS NOT NULL AND coalesce(try(json_valid(s)), false) AND try(json_type(s)) = 'OBJECT' AS ok FROM r)
SELECT record_id, broker_ts, value,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN NOT ok THEN 'malformed' ELSE 'no_fields' END AS reason
FROM p
WHERE NOT ok OR (try(json_extract_string(s, '$.user_id')) IS NULL AND try(json_extract_string(s, '$.username')) IS NULL
                 AND try(json_extract_string(s, '$.text')) IS NULL)
