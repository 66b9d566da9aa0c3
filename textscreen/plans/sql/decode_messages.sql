-- Typed messages from broker records holding at least one message field.
SELECT record_id, user_id, username, text FROM @MESSAGES@
