-- Tokens of each decoded message (order and repeats kept).
SELECT record_id, ts_tokens(text) AS tokens FROM @MESSAGES@
